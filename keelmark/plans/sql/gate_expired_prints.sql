SELECT file_id, file_name[:-5] AS contract, cutoff_date,
    count(*) AS late_lines, min(trade_date) AS first_late, max(trade_date) AS last_late
FROM (SELECT DISTINCT file_id, folder, file_name FROM price_files)
JOIN contract_catalog USING (folder, file_name)
JOIN parse_price_lines USING (file_id)
WHERE trade_date > cutoff_date
GROUP BY ALL
