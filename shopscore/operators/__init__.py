"""Reusable DataFrame operators: dedup, ranking, calendar spines, statistics."""
