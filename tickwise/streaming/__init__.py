"""Structured Streaming jobs: the message log to the keyed result tables."""
