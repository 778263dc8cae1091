"""Streaming feeds that update tables incrementally as new files arrive."""
