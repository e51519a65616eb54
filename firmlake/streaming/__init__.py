"""Structured Streaming jobs: lots arriving as files, requests arriving as a log."""
