"""Structured Streaming jobs that keep ratings results current as rows arrive."""
