WITH marked AS (
    SELECT *, file_name[:-5] AS series, settle IS DISTINCT FROM lag(settle) OVER landing AS starts
    FROM accepted_lines WINDOW landing AS (PARTITION BY file_name, trade_date ORDER BY landed_at, file_id)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY series, trade_date ORDER BY landed_at, file_id))::INT AS version_no
    FROM marked
)
SELECT series, trade_date, version_no, max(settle) AS settle, max(file_id) FILTER (starts) AS first_file_id,
    min(landed_at) AS valid_from,
    lead(min(landed_at)) OVER (PARTITION BY series, trade_date ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY series, trade_date, version_no
