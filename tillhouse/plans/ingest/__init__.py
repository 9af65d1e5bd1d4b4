"""Ingestion of exported CSV files into the purchases table, and related audits."""
