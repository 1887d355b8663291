SELECT g.trade_date, g.asof_timestamp_utc, f.trade_date AS fx_price_date, f.eurusd, f.available_timestamp_utc
FROM trade_date_grid g LEFT JOIN fx_daily f ON f.trade_date BETWEEN g.trade_date - 5 AND g.trade_date - 1
QUALIFY row_number() OVER (PARTITION BY g.trade_date ORDER BY f.trade_date DESC) = 1
