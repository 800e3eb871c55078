"""Corpus preparation for LLM training: filtering, PII handling, tokenisation and data layout."""
