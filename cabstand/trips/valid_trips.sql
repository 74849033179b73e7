-- Each step reads `trips`, which here stands for the result of the step before.
WITH clean AS {{trips/clean_trips}},
dated AS (WITH trips AS (FROM clean) FROM {{trips/time_features}}),
measured AS (WITH trips AS (FROM dated) FROM {{trips/trip_metrics}})
SELECT * FROM measured
