SELECT trade_date, asof_timestamp_utc, route, dest_contract, freight_contract,
    IF(needs_fx, dest_settle * eurusd / 3.412142e0, dest_settle) AS dest_price_usd_mmbtu,
    eurusd,
    freight_settle AS freight_rate_usd_day,
    freight_settle * (2 * laden_days + 2) / 3.5e6 AS freight_cost_usd_mmbtu,
    dest_price_usd_mmbtu * (1 - pow(1 - 15e-4, laden_days)) AS boiloff_cost_usd_mmbtu,
    canal_usd / 3.5e6 AS canal_cost_usd_mmbtu,
    2e5 / 3.5e6 AS port_cost_usd_mmbtu,
    regas_usd_mmbtu * pow(1 - 15e-4, laden_days) AS regas_cost_usd_mmbtu,
    max_staleness_days,
    dest_price_usd_mmbtu - (freight_cost_usd_mmbtu + boiloff_cost_usd_mmbtu + canal_cost_usd_mmbtu
        + port_cost_usd_mmbtu + regas_cost_usd_mmbtu) AS netback_usd_mmbtu
FROM aligned_prices JOIN routes USING (route)
