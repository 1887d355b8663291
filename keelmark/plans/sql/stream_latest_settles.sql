SELECT market, contract, trade_date, settle, settle_timestamp_utc, lag(trade_date) OVER history AS previous_date,
    lag(settle) OVER history AS previous_settle, row_number() OVER history AS prints
FROM all_futures WINDOW history AS (PARTITION BY market, contract ORDER BY trade_date)
QUALIFY lead(trade_date) OVER history IS NULL
