WITH valid AS {{trips/valid_trips}},
weekdays AS (
    SELECT pickup_day_of_week, count(DISTINCT pickup_date) AS service_days FROM valid GROUP BY 1
),
zone_totals AS (SELECT pulocationid, count(*) AS zone_trips FROM valid GROUP BY 1)
SELECT pulocationid, pickup_day_of_week, pickup_hour, count(*) AS trip_count, service_days,
       count(*) / service_days AS avg_trips, count(*) / zone_trips AS zone_share
FROM valid
JOIN weekdays USING (pickup_day_of_week)
JOIN zone_totals USING (pulocationid)
GROUP BY pulocationid, pickup_day_of_week, pickup_hour, service_days, zone_trips
