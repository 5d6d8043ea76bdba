"""Preparation of text corpora for training language models: filtering, deduplication, formatting and packing."""
