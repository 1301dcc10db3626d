"""Spark batch and streaming jobs for sentiment analysis of trending topics in social posts."""

__version__ = "0.1.0"
