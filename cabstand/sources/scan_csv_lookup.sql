SELECT * EXCLUDE (line_no) FROM {{sources/zone_records}}
