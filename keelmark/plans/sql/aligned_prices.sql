SELECT route, trade_date, x.asof_timestamp_utc,
    d.contract AS dest_contract, d.settle AS dest_settle, d.price_date AS dest_price_date,
    f.contract AS freight_contract, f.settle AS freight_settle, f.price_date AS freight_price_date,
    IF(needs_fx, x.eurusd, NULL) AS eurusd, IF(needs_fx, x.fx_price_date, NULL) AS fx_price_date,
    greatest(d.age_days, f.age_days, IF(needs_fx, trade_date - x.fx_price_date, 0))::INT AS max_staleness_days
FROM asof_settles d JOIN asof_settles f USING (route, trade_date) JOIN routes USING (route)
JOIN asof_fx x USING (trade_date)
WHERE d.leg = 'dest' AND f.leg = 'freight'
    AND d.settle_timestamp_utc <= x.asof_timestamp_utc AND f.settle_timestamp_utc <= x.asof_timestamp_utc
    AND (NOT needs_fx OR x.available_timestamp_utc <= x.asof_timestamp_utc)
