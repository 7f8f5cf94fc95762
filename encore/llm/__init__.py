"""Operators for preparing text corpora: language, duplicates, leaks, scores, mixing, shards."""
