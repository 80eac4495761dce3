"""Structured Streaming jobs: continuous landing and mart refresh."""
