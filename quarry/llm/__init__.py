"""Preparation of language-model training data: filters, near duplicates, mixing, sharding and search."""
