WITH ranked AS (
    SELECT *,
           (1 + 10 * (rank() OVER (ORDER BY trip_distance) - 1) // count(*) OVER ())::INT AS decile
    FROM {{trips/valid_trips}}
)
SELECT decile, count(*) AS trip_count,
       min(trip_distance) AS min_distance, max(trip_distance) AS max_distance,
       avg(cost_per_mile) AS avg_cost_per_mile, avg(cost_per_minute) AS avg_cost_per_minute,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile,
       sum(fare_amount) / sum(sum(fare_amount)) OVER () AS revenue_share
FROM ranked
GROUP BY 1
