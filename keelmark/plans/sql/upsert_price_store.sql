WITH stored AS (
    SELECT market, contract, trade_date, settle AS price, settle_timestamp_utc AS knowable_at FROM all_futures
    UNION ALL SELECT 'fx', 'EURUSD', trade_date, eurusd, available_timestamp_utc FROM fx_daily
)
SELECT market, contract, trade_date, coalesce(f.price, s.price) AS price,
    IF(f.price IS NULL OR f.price = s.price, s.knowable_at, f.knowable_at) AS knowable_at,
    CASE WHEN s.price IS NULL THEN 'inserted' WHEN f.price IS NULL THEN 'kept'
         WHEN s.price = f.price THEN 'unchanged' ELSE 'updated' END AS outcome
FROM stored s FULL JOIN stream_load_files f USING (market, contract, trade_date)
