"""Sentiment labelling for review text, and tools for evaluating label quality."""
