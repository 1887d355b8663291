SELECT table_name, count(trade_date) AS row_count, IF(table_name = 'fx_daily', NULL, count(DISTINCT name)) AS series,
    count(DISTINCT trade_date) AS trade_dates, min(trade_date) AS first_date, max(trade_date) AS last_date,
    max(age) AS worst_staleness_days
FROM (VALUES ('lng_futures_daily'), ('freight_futures_daily'), ('fx_daily'), ('netback_panel')) t(table_name)
LEFT JOIN (
    SELECT 'netback_panel' AS table_name, route AS name, trade_date, max_staleness_days AS age FROM netback_panel
    UNION ALL SELECT market || '_futures_daily', contract, trade_date, NULL FROM all_futures
    UNION ALL SELECT 'fx_daily', NULL, trade_date, NULL FROM fx_daily
) USING (table_name)
GROUP BY table_name
