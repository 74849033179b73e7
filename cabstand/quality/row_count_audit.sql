SELECT (SELECT count(*) FROM trips) AS raw_rows,
       (SELECT count(*) FROM {{trips/clean_trips}}) AS cleaned_rows,
       (SELECT count(*) FROM trips) - (SELECT count(*) FROM {{trips/clean_trips}}) AS removed_rows,
       (SELECT count(*) FROM {{trips/clean_trips}}) - (SELECT count(*) FROM {{trips/valid_trips}})
           AS capped_rows,
       (SELECT count(*) FROM {{trips/valid_trips}}) AS valid_rows,
       (SELECT count(*) FROM zones) AS lookup_rows,
       (SELECT count(*) FROM {{trips/trips_cleaned}}) AS final_rows
