"""Row-level building blocks: column expressions, and NumPy helpers for batches of vectors."""
