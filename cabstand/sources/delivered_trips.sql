-- Landed rows in the columns of `trips`, followed by the facts of their delivery.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       if(passenger_count = trunc(passenger_count), try_cast(passenger_count AS BIGINT), NULL)
           AS passenger_count,
       trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid,
       payment_type::BIGINT AS payment_type, fare_amount, extra, tip_amount, tolls_amount,
       congestion_surcharge, airport_fee, total_amount, source_file,
       booking_fee, delivery_id, arrived_at
FROM landed_trips
JOIN deliveries USING (delivery_id)
