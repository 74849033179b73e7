WITH rides AS (
    SELECT date_trunc('month', pickup_date)::DATE AS month_start, scope,
           if(scope = 'borough', pickup_borough, NULL) AS area,
           (pulocationid, dolocationid) AS route, fare_amount
    FROM {{trips/trips_cleaned}}, (VALUES ('city'), ('borough')) scopes(scope)
),
earlier AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM rides),
earlier_routes AS (
    SELECT month_start, scope, area, route, avg(fare_amount) AS fare FROM earlier GROUP BY ALL
),
earlier_months AS (
    SELECT month_start, scope, area, count(*) AS n, sum(fare_amount) AS previous_revenue
    FROM earlier
    GROUP BY ALL
),
months AS (
    SELECT r.month_start, r.scope, r.area, count(*) AS n, sum(fare_amount) AS revenue,
           revenue / sum(coalesce(fare, fare_amount)) AS fare_factor,
           count(fare) / count(*) AS matched_share
    FROM rides r
    LEFT JOIN earlier_routes e ON r.month_start = e.month_start AND r.scope = e.scope
        AND r.area IS NOT DISTINCT FROM e.area AND r.route = e.route
    GROUP BY 1, 2, 3
)
SELECT m.month_start, m.scope, m.area AS pickup_borough, revenue, previous_revenue,
       m.n / e.n AS volume_factor,
       revenue / previous_revenue / volume_factor / fare_factor AS mix_factor,
       fare_factor, matched_share
FROM months m
JOIN earlier_months e ON m.month_start = e.month_start AND m.scope = e.scope
    AND m.area IS NOT DISTINCT FROM e.area
