SELECT DISTINCT trade_date, timezone('America/New_York', trade_date + TIME '17:00') AS asof_timestamp_utc
FROM lng_futures_daily
