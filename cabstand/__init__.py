"""Taxi trip analytics on PySpark: from raw meter records to a fact table, reports and models."""

__version__ = "0.1.0"
