"""Incrementally update stored tables as source files and lookup tables change."""
