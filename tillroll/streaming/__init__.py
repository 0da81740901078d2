"""Structured Streaming jobs over the purchase and refund feeds."""
