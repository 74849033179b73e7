SELECT *,
       tpep_pickup_datetime::DATE AS pickup_date,
       hour(tpep_pickup_datetime)::INT AS pickup_hour,
       (dayofweek(tpep_pickup_datetime) + 1)::INT AS pickup_day_of_week,
       month(tpep_pickup_datetime)::INT AS pickup_month,
       year(tpep_pickup_datetime)::INT AS pickup_year,
       CASE WHEN isodow(tpep_pickup_datetime) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'morning'
            WHEN pickup_hour BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN pickup_hour BETWEEN 17 AND 21 THEN 'evening'
            ELSE 'night' END AS time_of_day
FROM trips
