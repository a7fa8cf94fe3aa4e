"""Structured Streaming jobs that keep results current as till files land."""
