"""Relational operators of the warehouse: keyed merges, landing-zone jobs, quality checks
and table storage."""
