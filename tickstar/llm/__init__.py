"""Training-data operators: deduplication, quality, mixing, sharding and packing of text."""
