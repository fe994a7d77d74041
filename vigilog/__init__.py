"""Spark jobs that ingest, enrich, profile and model network-attack logs."""

__version__ = "0.1.0"
