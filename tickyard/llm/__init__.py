"""Text corpus preparation for language model training: filtering, deduplication, privacy and data mixing."""
