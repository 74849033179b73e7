SELECT source_file, vendorid, rule_name,
       count(*) AS row_count,
       count(*) FILTER (list_contains(broken, rule_name)) AS failed,
       count(*) FILTER (broken = [rule_name]) AS failed_alone,
       failed / row_count AS fail_rate
FROM (
    SELECT *, unnest(['required', 'distance', 'fare', 'passengers', 'duration',
                      'speed_cap', 'duration_cap']) AS rule_name
    FROM {{quality/broken_rules}}
)
GROUP BY 1, 2, 3
