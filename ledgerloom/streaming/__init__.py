"""Structured Streaming jobs and the replay of stored tables as arriving files."""
