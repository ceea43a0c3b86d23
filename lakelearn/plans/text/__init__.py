"""Jobs that classify documents by language and tickets by topic."""
