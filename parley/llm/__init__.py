"""Corpus preparation for language-model training: filters, deduplication, packing."""
