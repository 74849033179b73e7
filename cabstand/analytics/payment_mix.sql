WITH mix AS (
    SELECT month_start, pickup_borough, payment_type, count(*) AS trip_count,
           count(*) / sum(count(*)) OVER market AS trip_share,
           sum(fare_amount) / sum(sum(fare_amount)) OVER market AS fare_share
    FROM (
        SELECT *, date_trunc('month', pickup_date)::DATE AS month_start FROM {{trips/trips_cleaned}}
    )
    GROUP BY 1, 2, 3
    WINDOW market AS (PARTITION BY month_start, pickup_borough)
)
SELECT this.*, past.trip_share AS previous_trip_share
FROM mix AS this
LEFT JOIN mix AS past
       ON past.month_start + INTERVAL 1 MONTH = this.month_start
      AND past.pickup_borough IS NOT DISTINCT FROM this.pickup_borough
      AND past.payment_type IS NOT DISTINCT FROM this.payment_type
