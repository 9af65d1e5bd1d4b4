"""Corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

Document operators take a DataFrame with an integer `doc_id` column and a `text` column. Unless
documented otherwise, null text is treated as empty, texts are never truncated, and empty input
produces an empty result. Other columns are never read. If they are passed through, result columns
overwrite any that have the same name.
"""
