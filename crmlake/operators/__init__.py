"""Reusable table operators: version selection, keyed merges, placeholders, checks."""
