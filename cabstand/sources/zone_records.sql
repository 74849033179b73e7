-- The well-formed lines after the header, with their line numbers.
WITH split AS (
    SELECT line_no,
           regexp_replace(line, '\r$', '') || ',' AS record,
           regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1) AS raw_fields,
           list_transform(raw_fields, lambda field: nullif(
               if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), ''
           )) AS fields
    FROM zone_csv
    WHERE line_no > (SELECT min(line_no) FROM zone_csv)
)
SELECT line_no, try_cast(fields[1] AS BIGINT) AS locationid,
       fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
FROM split
WHERE len(fields) = 4
  AND array_to_string(raw_fields, ',') || ',' = record
  AND regexp_full_match(fields[1], '[0-9]{1,18}')
