"""Reusable DataFrame operators: dedup, as-of joins, winner pick, ranking, statistics."""
