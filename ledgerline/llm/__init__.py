"""Preparing text corpora for language-model training: filters, near-duplicates, extraction, archives and packing."""
