"""Operators that turn a raw text corpus into training data: deduplication, filters, tokens and scores."""
