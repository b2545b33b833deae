"""Parquet storage for state and intermediate results on a shared file system."""
