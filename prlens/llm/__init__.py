"""Corpus preparation: language, quality, duplicates, mixing, tokens and web archives."""
