"""Structured Streaming jobs that keep the data lake layers up to date."""
