"""Jobs that search for similar vectors and texts."""
