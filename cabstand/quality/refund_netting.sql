SELECT tpep_pickup_datetime::DATE AS pickup_date,
       sum(charged)::BIGINT AS charges,
       sum(refunded)::BIGINT AS refunds,
       sum(least(charged, refunded))::BIGINT AS matched,
       sum(if(charged > 0, fare * charged, 0)) AS gross_fare,
       sum(if(charged > refunded, fare * (charged - refunded), 0)) AS net_fare
FROM {{quality/charges_and_refunds}}
GROUP BY 1
