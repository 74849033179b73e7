WITH routes AS (
    SELECT pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, count(*) AS trip_count,
           sum(fare_amount + if(isfinite(tip_amount), tip_amount, 0)
                           + if(isfinite(tolls_amount), tolls_amount, 0)) AS total_revenue
    FROM {{trips/trips_cleaned}}
    GROUP BY 1, 2, 3, 4
)
SELECT *,
       (rank() OVER (PARTITION BY pickup_borough ORDER BY round(total_revenue, 2) DESC))::INT
           AS revenue_rank,
       total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY pickup_borough), 0)
           AS borough_share
FROM routes
QUALIFY revenue_rank <= 10
