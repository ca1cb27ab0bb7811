"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication, mixing and tokenization."""
