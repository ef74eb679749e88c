"""Reusable DataFrame operators: deduplication, joins, merges, checks and profiles."""
