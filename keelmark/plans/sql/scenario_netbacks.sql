WITH terms AS (
    SELECT *, unnest((SELECT list(s) FROM scenarios s), recursive := true) FROM routes
), days AS (
    SELECT t.*, s.* EXCLUDE (route, dest_contract), laden_days + IF(canal_usd > 0, detour_days, 0) AS at_sea,
        loading_month + (load_day - 1 + at_sea) AS arrival,
        dest_product || 'FGHJKMNQUVXZ'[month(arrival)] || year(arrival) AS dest_contract
    FROM terms t JOIN cargo_contract_schedule s USING (route)
)
SELECT scenario, route, s.trade_date, dest_contract,
    (s.trade_date - least(d.trade_date, f.trade_date, IF(needs_fx, x.trade_date, NULL)))::INT AS max_staleness_days,
    (d.settle * IF(needs_fx, eurusd / 3.412142, 1) - regas_usd_mmbtu * regas_factor) * pow(1 - boil_off_per_day, at_sea)
        - (f.settle * (round_trip * at_sea + port_days) + canal_usd * canal_factor + port_cost_usd) / cargo_mmbtu
        AS netback_usd_mmbtu
FROM days s
ASOF JOIN lng_futures_daily d ON d.contract = s.dest_contract AND d.trade_date <= s.trade_date
ASOF JOIN freight_futures_daily f ON f.contract = s.freight_contract AND f.trade_date <= s.trade_date
ASOF LEFT JOIN fx_daily x ON x.trade_date < s.trade_date
WHERE max_staleness_days <= tolerance_days
    AND greatest(d.settle_timestamp_utc, f.settle_timestamp_utc) <= s.asof_timestamp_utc
    AND (NOT needs_fx OR x.available_timestamp_utc <= s.asof_timestamp_utc)
