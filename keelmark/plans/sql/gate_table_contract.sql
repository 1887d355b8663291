WITH candidates AS (
    SELECT folder, fault, row_number() OVER (PARTITION BY folder, file_name, trade_date) AS nth
    FROM file_verdicts JOIN parse_price_lines USING (file_id)
    WHERE verdict NOT IN ('ignored', 'bad_name')
)
SELECT table_name, count(nth) AS candidate_rows, count(fault) AS null_rows,
    count(*) FILTER (fault IS NULL AND nth = 2) AS repeated_keys,
    count(*) FILTER (fault IS NULL AND nth > 1) AS surplus_rows,
    null_rows + repeated_keys = 0 AS writable
FROM (VALUES ('lng', 'lng_futures_daily'), ('freight', 'freight_futures_daily'), ('fx', 'fx_daily')) t(folder,
    table_name)
LEFT JOIN candidates USING (folder)
GROUP BY table_name
