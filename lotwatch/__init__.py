"""Spark jobs that turn crawled vehicle listings into price histories and market statistics."""

__version__ = "0.1.0"
