"""Operators that prepare text corpora for training: cleaning, deduplication, search, packing and archives."""
