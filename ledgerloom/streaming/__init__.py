"""Structured Streaming jobs that keep current versions and totals up to date."""
