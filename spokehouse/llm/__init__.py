"""Operators for preparing text corpora: filtering, deduplication, tokenisation and packing."""
