WITH days AS (
    SELECT *, IF(needs_fx, eurusd / 3.412142, 1) AS rate,
        row_number() OVER (PARTITION BY route ORDER BY trade_date) AS nth
    FROM aligned_prices JOIN routes USING (route)
)
SELECT b.route, b.trade_date, a.trade_date AS previous_date,
    (a.dest_contract, a.freight_contract) <> (b.dest_contract, b.freight_contract) AS rolled,
    (b.dest_settle - a.dest_settle) * a.rate * pow(0.9985, b.laden_days) AS price_effect,
    b.dest_settle * (b.rate - a.rate) * pow(0.9985, b.laden_days) AS fx_effect,
    (a.freight_settle - b.freight_settle) * (2 * b.laden_days + 2) / 3.5e6 AS freight_effect,
    price_effect + fx_effect + freight_effect AS netback_change
FROM days a JOIN days b ON a.route = b.route AND a.nth + 1 = b.nth
