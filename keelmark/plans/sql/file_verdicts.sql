WITH judged AS (
    SELECT f.file_id, f.folder, f.file_name, count(l.line_no) AS lines, CASE
        WHEN c.status IS NULL AND (f.folder, f.file_name) <> ('fx', 'eurusd_daily.csv') THEN 'ignored'
        WHEN c.status <> 'ok' THEN 'bad_name'
        WHEN lines = 0 OR bool_or(l.fault = 'blank') THEN 'blank'
        WHEN bool_or(l.fault = 'unparseable') THEN 'unparseable'
        WHEN bool_or(l.trade_date > c.cutoff_date) THEN 'expired'
        WHEN bool_or(i.status = 'ambiguous') THEN 'ambiguous_time'
        WHEN count(DISTINCT l.trade_date) < lines THEN 'duplicate'
        WHEN f.folder = 'lng' AND min(l.settle) <= 0 THEN 'non_positive'
        ELSE 'accepted' END AS verdict
    FROM (SELECT DISTINCT file_id, folder, file_name FROM price_files) f
    LEFT JOIN contract_catalog c USING (folder, file_name)
    LEFT JOIN market_products p USING (product)
    LEFT JOIN parse_price_lines l USING (file_id)
    LEFT JOIN settle_instants i USING (settle_zone, settle_minute, trade_date)
    GROUP BY f.file_id, f.folder, f.file_name, c.status
)
SELECT file_id, folder, file_name, verdict, IF(verdict IN ('ignored', 'bad_name'), NULL, lines) AS line_count
FROM judged
