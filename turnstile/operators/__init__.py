"""Reusable DataFrame operators: latest-per-key, keyed merges, ids, positions."""
