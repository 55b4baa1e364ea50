"""Structured Streaming jobs over a landing folder of sales-line files."""
