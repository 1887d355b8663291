SELECT folder, file_name, count(DISTINCT trade_date) AS lost_dates,
    min(trade_date) AS first_lost, max(trade_date) AS last_lost, max(landed_at) AS last_refused_at
FROM file_verdicts
JOIN (SELECT DISTINCT file_id, landed_at FROM price_files) USING (file_id)
JOIN parse_price_lines USING (file_id)
LEFT JOIN contract_catalog USING (folder, file_name)
ANTI JOIN accepted_lines USING (file_name, trade_date)
WHERE verdict NOT IN ('accepted', 'ignored', 'bad_name') AND fault IS NULL
    AND (cutoff_date IS NULL OR trade_date <= cutoff_date)
GROUP BY folder, file_name
