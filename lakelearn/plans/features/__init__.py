"""Jobs that prepare features and evaluation folds."""
