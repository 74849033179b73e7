"""Aggregates of the fact table."""
