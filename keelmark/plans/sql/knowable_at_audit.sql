SELECT * FROM (
    SELECT product AS source, trade_date, settle_timestamp_utc AS knowable_at FROM all_futures
    UNION SELECT 'EURUSD', trade_date, available_timestamp_utc FROM fx_daily
)
WHERE trade_date IN (DATE '2022-06-14', DATE '2023-01-12')
