"""Sentiment analytics for multilingual video comments, on Spark tables and streams."""

__version__ = "0.1.0"
