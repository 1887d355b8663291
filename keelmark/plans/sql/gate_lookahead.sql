SELECT route, trade_date, leg, price_date, settle_timestamp_utc AS knowable_at, asof_timestamp_utc
FROM asof_settles JOIN trade_date_grid USING (trade_date)
WHERE settle_timestamp_utc > asof_timestamp_utc
UNION ALL
SELECT route, trade_date, 'fx', fx_price_date, available_timestamp_utc, asof_timestamp_utc
FROM cargo_contract_schedule JOIN routes USING (route) JOIN asof_fx USING (trade_date, asof_timestamp_utc)
WHERE needs_fx AND available_timestamp_utc > asof_timestamp_utc
