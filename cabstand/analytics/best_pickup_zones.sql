WITH shifts AS (
    SELECT is_weekend, time_of_day, pulocationid, count(*) AS trip_count,
           sum(fare_amount + if(isfinite(tip_amount), tip_amount, 0))
               / (sum(trip_duration_min) / 60) AS earnings_per_hour
    FROM {{trips/valid_trips}}
    GROUP BY 1, 2, 3
    HAVING trip_count >= 50
)
SELECT is_weekend, time_of_day,
       (row_number() OVER (
           PARTITION BY is_weekend, time_of_day
           ORDER BY round(earnings_per_hour, 2) DESC, pulocationid
       ))::INT AS zone_rank,
       pulocationid, trip_count, earnings_per_hour
FROM shifts
QUALIFY zone_rank <= 5
