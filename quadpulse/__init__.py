"""Engagement analytics for a campus app, on Apache Spark."""

__version__ = "0.1.0"
