"""Restartable jobs over the landing feed, built on Structured Streaming."""
