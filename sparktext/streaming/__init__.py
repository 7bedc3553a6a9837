"""Structured Streaming jobs over post exports."""
