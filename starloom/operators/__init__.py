"""Generic table operators: surrogate keys, merges, lookups and quality checks."""
