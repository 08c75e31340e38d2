"""Preparation of language-model training data: archives, deduplication, filtering, mixing, tokens."""
