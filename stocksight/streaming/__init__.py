"""Structured Streaming jobs over the feed of submitted stock reports."""
