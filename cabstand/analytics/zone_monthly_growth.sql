WITH months AS (
    SELECT pulocationid, date_trunc('month', pickup_date)::DATE AS month_start,
           count(*) AS trip_count, sum(fare_amount) AS total_revenue
    FROM {{trips/valid_trips}}
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, total_revenue / sum(total_revenue) OVER (PARTITION BY month_start) AS revenue_share,
           (rank() OVER (PARTITION BY month_start ORDER BY round(total_revenue, 2) DESC))::INT
               AS revenue_rank
    FROM months
)
SELECT this.*, this.total_revenue / past.total_revenue AS growth_ratio,
       past.revenue_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS past
       ON past.pulocationid = this.pulocationid
      AND past.month_start + INTERVAL 1 MONTH = this.month_start
