"""Streaming jobs that process ride messages."""
