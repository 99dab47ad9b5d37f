"""Text preparation for language-model training: filtering, deduplication, mixing, sharding and formatting."""
