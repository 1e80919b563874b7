"""Operators for preparing text corpora: web-archive derivatives, main-text
extraction, language, quality, secrets, near copies, mixing, tokens and vector search."""
