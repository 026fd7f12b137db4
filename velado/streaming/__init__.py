"""Streaming protection jobs."""
