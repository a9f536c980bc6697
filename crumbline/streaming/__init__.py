"""Structured Streaming jobs over the sales and review feeds."""
