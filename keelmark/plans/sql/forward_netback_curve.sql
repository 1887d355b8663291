WITH days AS (
    SELECT *, (date_trunc('month', trade_date) + to_months(months_ahead))::DATE AS loading_month,
        loading_month + 14 + laden_days AS arrival,
        dest_product || 'FGHJKMNQUVXZ'[month(arrival)] || year(arrival) AS dest_contract,
        freight_product || 'FGHJKMNQUVXZ'[month(loading_month)] || year(loading_month) AS freight_contract
    FROM (SELECT route, trade_date, asof_timestamp_utc, unnest(range(1, 7))::INT AS months_ahead
        FROM cargo_contract_schedule)
    JOIN routes USING (route)
)
SELECT route, s.trade_date, months_ahead, loading_month, dest_contract, freight_contract,
    (s.trade_date - least(d.trade_date, f.trade_date, IF(needs_fx, x.trade_date, NULL)))::INT AS max_staleness_days,
    (d.settle * IF(needs_fx, eurusd / 3.412142, 1) - regas_usd_mmbtu) * pow(0.9985, laden_days)
        - (f.settle * (2 * laden_days + 2) + canal_usd + 2e5) / 3.5e6 AS netback_usd_mmbtu
FROM days s
ASOF JOIN lng_futures_daily d ON d.contract = s.dest_contract AND d.trade_date <= s.trade_date
ASOF JOIN freight_futures_daily f ON f.contract = s.freight_contract AND f.trade_date <= s.trade_date
ASOF LEFT JOIN fx_daily x ON x.trade_date < s.trade_date
WHERE max_staleness_days <= 5 AND greatest(d.settle_timestamp_utc, f.settle_timestamp_utc) <= s.asof_timestamp_utc
    AND (NOT needs_fx OR x.available_timestamp_utc <= s.asof_timestamp_utc)
