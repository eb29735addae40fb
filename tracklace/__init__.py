"""Playlist profiling, similarity search and continuation on Apache Spark."""

__version__ = "0.2.0"
