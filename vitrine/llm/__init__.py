"""Training-data operators: mixing, deduplication, filtering, search and packing of text corpora."""
