"""Structured Streaming jobs that incrementally update tables as feed responses and roster changes arrive."""
