"""Structured Streaming jobs over received match files and over deliveries."""
