"""Operators Spark lacks as one call: exact distributed ranking, modal values, top-k per group."""
