"""Structured Streaming jobs over arriving events, sessions and purchases."""
