"""Batch jobs. Each reads its tables from a data directory and returns its result as a DataFrame."""
