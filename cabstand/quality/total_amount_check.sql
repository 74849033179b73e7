WITH billed AS (
    SELECT source_file, vendorid,
           [total_amount, -fare_amount, -extra, -tip_amount, -tolls_amount,
            -congestion_surcharge, -airport_fee] AS amounts,
           if(total_amount IS NULL OR list_max(list_transform(amounts, lambda a: abs(a))) >= 1e9,
              NULL, list_sum(list_transform(amounts, lambda a: round(a * 100)))) AS gap
    FROM trips
)
SELECT source_file, vendorid,
       CASE WHEN gap IS NULL THEN 'unknown' WHEN gap = 0 THEN 'equal'
            WHEN gap > 0 THEN 'over' ELSE 'under' END AS outcome,
       count(*) AS row_count, sum(gap)::BIGINT AS gap_cents
FROM billed
GROUP BY 1, 2, 3
