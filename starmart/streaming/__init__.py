"""Structured Streaming jobs that keep silver, gold and report tables current."""
