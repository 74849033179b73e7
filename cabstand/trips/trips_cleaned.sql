WITH valid AS {{trips/valid_trips}},
named AS (WITH trips AS (FROM valid) FROM {{trips/zone_enrichment}})
SELECT * FROM named
