"""Structured Streaming jobs that keep totals and latest responses up to date."""
