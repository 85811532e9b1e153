"""Structured Streaming forms of the sync, weekly and manual-change jobs."""
