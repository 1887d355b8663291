WITH terms AS (
    SELECT pair_id, trade_date, laden_days, dest_price_usd_mmbtu - regas_usd_mmbtu AS worth,
        freight_rate_usd_day / 3.5e6 AS hire, (canal_usd + 2e5) / 3.5e6 + netback_europe AS hurdle
    FROM shared_arbs JOIN route_pairs USING (pair_id) JOIN routes ON route = asia_route
    JOIN netback_panel USING (route, trade_date)
)
SELECT pair_id, trade_date, laden_days,
    CASE WHEN worth - 2 * hire <= hurdle THEN 'never' WHEN worth * pow(0.9985, 120) - 242 * hire >= hurdle THEN 'always'
         ELSE 'solved' END AS status,
    CASE WHEN status = 'solved' THEN list_reduce(
        [120 / pow(2, n) FOR n IN range(1, 48)],
        lambda x, step: x + IF(worth * pow(0.9985, x + step) - (2 * (x + step) + 2) * hire > hurdle, step, 0),
        0e0) END AS breakeven_days
FROM terms
