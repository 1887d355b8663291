WITH days AS (SELECT *, unnest((SELECT list(trade_date) FROM trade_date_grid)) AS trade_date FROM routes)
SELECT route, trade_date, asof_timestamp_utc, last_day(trade_date) + 1 AS loading_month,
    date_trunc('month', loading_month + 14 + laden_days)::DATE AS delivery_month,
    dest_product || 'FGHJKMNQUVXZ'[month(delivery_month)] || year(delivery_month) AS dest_contract,
    freight_product || 'FGHJKMNQUVXZ'[month(loading_month)] || year(loading_month) AS freight_contract
FROM days JOIN trade_date_grid USING (trade_date)
