"""Market basket analysis jobs."""
