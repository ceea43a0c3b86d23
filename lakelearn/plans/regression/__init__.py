"""Jobs that fit and evaluate regression models."""
