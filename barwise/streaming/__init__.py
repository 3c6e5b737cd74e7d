"""Structured Streaming jobs over bar deliveries."""
