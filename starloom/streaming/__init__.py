"""Structured Streaming jobs: the sales topic into a continuously upserted star."""
