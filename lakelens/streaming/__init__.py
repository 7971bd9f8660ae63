"""Structured Streaming versions of the session roll-ups."""
