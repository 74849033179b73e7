"""Scheduled jobs: ingestion of deliveries into the raw table and the downstream batch job."""
