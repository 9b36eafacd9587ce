"""LLM training data preparation: filtering, deduplication, tokenization and data formats."""
