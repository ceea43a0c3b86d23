"""Unsupervised learning jobs."""
