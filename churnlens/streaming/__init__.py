"""Structured Streaming jobs that keep contract figures current as rows arrive."""
