SELECT source_file,
       date_diff('month', date_trunc('month', tpep_pickup_datetime), try_cast(
           regexp_extract(source_file, '[0-9]{4}-(0[1-9]|1[0-2])') || '-01' AS TIMESTAMP
       ))::INT AS months_late,
       count(*) AS row_count,
       count(*) FILTER (len(broken) = 0) AS valid_count,
       sum(if(len(broken) = 0, fare_amount, 0)) AS valid_fare
FROM {{quality/broken_rules}}
GROUP BY 1, 2
