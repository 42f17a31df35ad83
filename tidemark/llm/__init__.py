"""Operators for preparing text corpora: filtering, deduplication, search, tokenising and packing."""
