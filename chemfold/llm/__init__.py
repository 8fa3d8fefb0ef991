"""Preparing language-model training data: scoring, cleaning, deduplication, search and mixing."""
