"""Reusable DataFrame operators: bounded lookups, top-k, distributed row numbering,
co-rating pair moments, multi-source breadth-first search and user-function hooks."""
