"""Reusable DataFrame operators: latest row per key, sides, counts, numbering, checks, flatteners."""
