"""Structured Streaming jobs that incrementally update tables while a campaign runs."""
