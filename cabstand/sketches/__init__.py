"""Approximate aggregates using Spark's mergeable sketches, with one scan and a bounded shuffle."""
