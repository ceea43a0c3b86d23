"""Reusable operators that transform DataFrames or fit models, independent of any specific input table."""
