"""Spark jobs that ingest a game catalogue from a REST API into validated, analysis-ready tables."""

__version__ = "0.1.0"
