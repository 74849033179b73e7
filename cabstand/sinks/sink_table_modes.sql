WITH modes(save_mode, keeps_earlier, keeps_newest) AS (
    VALUES ('overwrite', false, true), ('append', true, true),
           ('ignore', true, false), ('error', true, false)
),
marked AS (SELECT source_file, source_file = max(source_file) OVER () AS is_newest FROM trips)
SELECT save_mode, save_mode = 'error' AS refused,
       count(source_file) AS row_count,
       count(DISTINCT source_file) AS source_files,
       max(source_file) AS newest_file
FROM modes
LEFT JOIN marked ON if(is_newest, keeps_newest, keeps_earlier)
GROUP BY 1
