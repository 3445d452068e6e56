"""Training-data operators over a table of documents: scoring, filtering, deduplication, mixing, packing, encoding."""
