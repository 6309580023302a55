"""Spark jobs for marketplace late-delivery analytics."""

__version__ = "0.1.0"
