WITH needs AS (
    SELECT route, trade_date, 'dest' AS leg, 'lng' AS market, dest_contract AS contract FROM cargo_contract_schedule
    UNION ALL
    SELECT route, trade_date, 'freight', 'freight', freight_contract FROM cargo_contract_schedule
), found AS (
    SELECT n.route, n.trade_date, n.leg, p.trade_date AS price_date, p.settle, p.settle_timestamp_utc
    FROM needs n ASOF JOIN all_futures p ON n.market = p.market AND n.contract = p.contract
        AND n.trade_date >= p.trade_date
)
SELECT route, trade_date, leg, contract, price_date, settle, settle_timestamp_utc,
    (trade_date - price_date)::INT AS age_days
FROM needs LEFT JOIN (SELECT * FROM found WHERE trade_date - price_date <= 5) USING (route, trade_date, leg)
