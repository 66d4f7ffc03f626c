"""Spark jobs for ingestion, analytics and monitoring of a text-to-speech service."""

__version__ = "0.1.0"
