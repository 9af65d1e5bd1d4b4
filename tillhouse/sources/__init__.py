"""Readers for Parquet tables, exported CSV files and relational databases."""
