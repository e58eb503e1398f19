"""Operators for preparing training text: filtering, near-duplicates, packing, archives and scoring."""
