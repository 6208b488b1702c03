"""Structured Streaming jobs that keep stored tables up to date and survive restarts."""
