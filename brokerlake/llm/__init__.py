"""Preparation of text for language-model training: deduplication, filtering, scoring, tokens."""
