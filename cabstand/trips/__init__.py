"""Build the fact table from meter records: validation, derived columns and zone enrichment."""
