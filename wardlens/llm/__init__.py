"""Corpus preparation for language model training: filtering, deduplication, mixing and packing."""
