WITH banded AS (
    SELECT *,
           CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 'unknown'
                WHEN tip_amount < 0 THEN 'negative'
                WHEN tip_amount = 0 THEN 'zero'
                WHEN round(tip_percentage, 6) < 10 THEN 'under_10'
                WHEN round(tip_percentage, 6) < 20 THEN 'under_20'
                WHEN round(tip_percentage, 6) < 30 THEN 'under_30'
                ELSE '30_plus' END AS tip_band
    FROM {{trips/valid_trips}}
)
SELECT payment_type, time_of_day, tip_band, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
       count(*) / sum(count(*)) OVER (PARTITION BY payment_type, time_of_day) AS band_share
FROM banded
GROUP BY 1, 2, 3
