WITH started AS {{reports/daily_summary}},
loaded AS {{plans/loaded_trips}},
merged AS (WITH trips AS (FROM loaded) FROM {{reports/daily_summary}}),
grown AS (
    SELECT pickup_date, trip_count FROM merged EXCEPT SELECT pickup_date, trip_count FROM started
)
SELECT merged.*,
       CASE WHEN started.trip_count IS NULL THEN 'inserted'
            WHEN merged.trip_count > started.trip_count THEN 'updated'
            WHEN EXISTS (FROM grown WHERE merged.pickup_date - grown.pickup_date BETWEEN 1 AND 6)
                THEN 'rolled'
            ELSE 'unchanged' END AS merge_action
FROM merged
LEFT JOIN started USING (pickup_date)
