SELECT * EXCLUDE (broken), array_to_string(broken, ',') AS failed_rules
FROM {{quality/broken_rules}}
WHERE len(broken) > 0
