WITH binned AS (
    SELECT source_file,
           unnest(['fare', 'distance', 'minutes']) AS measure,
           least(floor(unnest([fare_amount / 5, trip_distance, trip_duration_min / 3])), 19) AS bin
    FROM {{trips/valid_trips}}
),
shares AS (
    SELECT source_file, measure, position, count(*) AS trip_count,
           (count(*) FILTER (bin = position) + 1) / (count(*) + 20) AS p
    FROM (SELECT *, unnest(range(20)) AS position FROM binned)
    GROUP BY 1, 2, 3
),
paired AS (
    SELECT *, lag(p) OVER by_file AS q, lag(source_file) OVER by_file AS previous_file
    FROM shares
    WINDOW by_file AS (PARTITION BY measure, position ORDER BY source_file)
)
SELECT source_file, measure, previous_file, trip_count, sum((p - q) * ln(p / q)) AS stability_index
FROM paired
WHERE previous_file IS NOT NULL
GROUP BY 1, 2, 3, 4
