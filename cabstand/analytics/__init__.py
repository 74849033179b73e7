"""Demand, fleet, revenue, travel time and pricing analytics.

A `valid_df` parameter expects valid trips from `cabstand.trips.fact`; a `fact_df` parameter expects
fact table rows. Each analysis starts with a grouped aggregation, which Spark partially computes
before the shuffle. Window functions and self-joins run only on the aggregated rows.
"""
