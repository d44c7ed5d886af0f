"""Snapshot ETL and reporting for animal shelters on Apache Spark."""

__version__ = "0.1.0"
