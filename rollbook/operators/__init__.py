"""Reusable DataFrame transformations: merging, change tracking, filtering and row numbering."""
