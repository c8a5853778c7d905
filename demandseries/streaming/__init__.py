"""Structured Streaming jobs over the order-line and correction feeds."""
