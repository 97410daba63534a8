"""Ingest, track and analyse property auction listings with Apache Spark."""

__version__ = "0.1.0"
