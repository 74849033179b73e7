"""SparkSession setup for command-line runs. Library functions use the caller's session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Sketches cover a few hundred groups. Above this threshold, Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cabstand", settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Spark properties in `settings` override the defaults."""
    properties = {"spark.app.name": app_name, **DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.config(map=properties).getOrCreate()
