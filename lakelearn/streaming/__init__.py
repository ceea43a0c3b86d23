"""Streaming jobs that incrementally update stored tables as files arrive in the input folders.

Each call ingests the files not yet processed for its ``output_dir`` in bounded micro-batches and returns
the cumulative result. Late rows are never dropped. Writes are versioned by batch ID, so a batch
replayed after a restart supersedes its previous attempt.
"""
