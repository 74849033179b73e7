WITH delivered AS {{sources/delivered_trips}},
valid AS (WITH trips AS (FROM delivered) FROM {{trips/valid_trips}}),
counted AS (
    SELECT *,
           (SELECT count(*) FROM delivered WHERE delivery_id = d.delivery_id) AS row_count,
           (SELECT count(*) FROM valid WHERE delivery_id = d.delivery_id) AS valid_count
    FROM deliveries AS d
)
SELECT delivery_id, source_file, row_count, valid_count,
       CASE WHEN status <> 'complete' THEN 'incomplete'
            WHEN NOT source_file GLOB 'yellow_tripdata_*.parquet' THEN 'misnamed'
            WHEN row_count = 0 THEN 'empty'
            WHEN 5 * valid_count < 4 * row_count THEN 'dirty'
            ELSE 'passed' END AS verdict
FROM counted
