"""Preparation of language-model training text: filters, deduplication, formatting, tokens and scores."""
