"""Text preprocessing for LLM training: filtering, deduplication, mixing and formatting."""
