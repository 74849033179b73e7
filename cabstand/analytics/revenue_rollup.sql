SELECT CASE grouping(month_start, pickup_borough, pickup_zone)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       month_start, pickup_borough, pickup_zone,
       count(*) AS trip_count,
       sum(fare_amount) AS total_fare,
       sum(if(isfinite(tip_amount), tip_amount, 0)) AS total_tips,
       sum(if(isfinite(tolls_amount), tolls_amount, 0)) AS total_tolls
FROM (SELECT *, date_trunc('month', pickup_date)::DATE AS month_start FROM {{trips/trips_cleaned}})
GROUP BY ROLLUP (month_start, pickup_borough, pickup_zone)
HAVING trip_count > 0
