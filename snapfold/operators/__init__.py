"""DataFrame operators: column shaping, key pairing, merging, deduplication, typing."""
