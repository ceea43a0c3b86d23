"""Data sources and sinks: input table definitions, persisted results and the shared workspace."""
