"""Corpus preparation for LLM training: extraction, filtering, deduplication and tokenization."""
