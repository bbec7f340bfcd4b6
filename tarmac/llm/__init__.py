"""Training-data operators: text deduplication, quality, mixing, tokens and vector search."""
