"""Corpus preparation: filtering, deduplication, packing and storage of training text."""
