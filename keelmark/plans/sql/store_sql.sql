SELECT source, date_trunc('month', trade_date)::DATE AS trade_month, count(*) AS row_count,
    strftime(timezone('UTC', max(instant)), '%Y-%m-%d %H:%M:%S') AS last_instant_utc
FROM (
    SELECT market || '_futures_daily' AS source, trade_date, settle_timestamp_utc AS instant FROM all_futures
    UNION ALL SELECT 'fx_daily', trade_date, available_timestamp_utc FROM fx_daily
    UNION ALL SELECT 'netback_panel', trade_date, asof_timestamp_utc FROM netback_panel
    UNION ALL SELECT 'arb_spread', trade_date, NULL FROM shared_arbs
)
GROUP BY ALL
