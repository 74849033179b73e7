WITH started AS {{reports/hourly_stats}},
loaded AS {{plans/loaded_trips}},
merged AS (WITH trips AS (FROM loaded) FROM {{reports/hourly_stats}})
SELECT merged.*,
       CASE WHEN started.trip_count IS NULL THEN 'inserted'
            WHEN merged.trip_count > started.trip_count THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM merged
LEFT JOIN started USING (pickup_date, pickup_hour)
