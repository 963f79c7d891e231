"""Structured Streaming jobs: feed deliveries folded into the current version of every file."""
