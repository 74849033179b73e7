WITH paced AS (
    SELECT pickup_date, trip_duration_min AS actual,
           trip_distance * CASE
               WHEN count(*) OVER zone - count(*) OVER zone_today >= 10 THEN
                   (sum(actual) OVER zone - sum(actual) OVER zone_today)
                   / (sum(trip_distance) OVER zone - sum(trip_distance) OVER zone_today)
               WHEN count(*) OVER city > count(*) OVER city_today THEN
                   (sum(actual) OVER city - sum(actual) OVER city_today)
                   / (sum(trip_distance) OVER city - sum(trip_distance) OVER city_today)
               ELSE sum(actual) OVER zone_today / sum(trip_distance) OVER zone_today
           END AS usual
    FROM {{trips/valid_trips}}
    WINDOW zone AS (PARTITION BY is_weekend, time_of_day, pulocationid),
           zone_today AS (PARTITION BY is_weekend, time_of_day, pulocationid, pickup_date),
           city AS (PARTITION BY is_weekend, time_of_day),
           city_today AS (PARTITION BY is_weekend, time_of_day, pickup_date)
),
dated AS (
    SELECT *, count(*) OVER day AS n, sum(actual) OVER day / sum(usual) OVER day AS ratio
    FROM paced
    WINDOW day AS (PARTITION BY pickup_date)
),
days AS (
    SELECT pickup_date, count(*) AS trip_count, sum(actual) AS actual_minutes,
           sum(usual) AS usual_minutes, actual_minutes / usual_minutes AS slowdown,
           sqrt(sum((actual - ratio * usual) ** 2) * trip_count / nullif(trip_count - 1, 0))
               / usual_minutes AS error
    FROM dated
    GROUP BY 1
)
SELECT * EXCLUDE (error), round(error, 6) AS standard_error,
       (slowdown - 3 * error > 1.1 AND trip_count * 10 >= (SELECT median(n) FROM dated)) IS TRUE
           AS is_slow
FROM days
