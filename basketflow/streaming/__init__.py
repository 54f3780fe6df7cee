"""Structured Streaming versions of the bronze, silver and metric jobs."""
