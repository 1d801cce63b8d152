"""Exports and status tables updated incrementally with Structured Streaming."""
