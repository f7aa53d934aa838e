"""Audit, clean, model and analyse building equipment telemetry with Apache Spark."""

__version__ = "0.1.0"
