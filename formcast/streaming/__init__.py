"""Structured Streaming jobs over round rows as they are loaded."""
