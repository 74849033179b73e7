"""Readers that validate their input against the declared schema and return a DataFrame."""
