WITH hours AS (
    SELECT pulocationid, pickup_date, pickup_hour, count(*) AS trip_count
    FROM {{trips/valid_trips}}
    GROUP BY 1, 2, 3
),
comparisons AS (SELECT *, pickup_date - unnest([7, 14, 21, 28]) AS compared FROM hours)
SELECT this.pulocationid, this.pickup_date, this.pickup_hour, this.trip_count,
       count(*)::INT AS weeks_compared, avg(coalesce(past.trip_count, 0)) AS expected_trips
FROM comparisons AS this
LEFT JOIN hours AS past
       ON past.pulocationid = this.pulocationid
      AND past.pickup_hour = this.pickup_hour
      AND past.pickup_date = compared
WHERE compared IN (SELECT pickup_date FROM hours)
GROUP BY 1, 2, 3, 4
HAVING weeks_compared >= 2 AND this.trip_count >= 2 * expected_trips + 5
