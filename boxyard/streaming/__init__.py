"""Structured Streaming jobs over the registration and change feeds."""
