"""Sinks for named tables in any format, Parquet tables updated in place, and ledgers."""
