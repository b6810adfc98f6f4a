"""Structured Streaming versions of the keyed landing upserts."""
