"""Preparing text corpora for model training: sharding, cleaning, scoring,
scanning, near-duplicate removal, extraction, tokenizing and packing."""
