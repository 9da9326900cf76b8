"""Reusable table operators: dedup, history windows, scoring, joins on keys that may be NULL."""
