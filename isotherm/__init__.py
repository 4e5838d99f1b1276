"""Ingestion, maintenance and analysis of weather-station temperature data on Apache Spark."""

__version__ = "0.1.0"
