"""Jobs that classify members and vectors."""
