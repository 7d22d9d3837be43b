"""Preparing text corpora for model training: cleaning, deduplication, mixing, packing, sharding."""
