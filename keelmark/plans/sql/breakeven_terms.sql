SELECT pair_id, trade_date, dest_price_usd_mmbtu - arb_usd_mmbtu / pow(0.9985, laden_days) AS breakeven_price_usd_mmbtu,
    freight_rate_usd_day + arb_usd_mmbtu * 3.5e6 / nullif(2 * laden_days + 2, 0) AS breakeven_hire_usd_day,
    canal_usd + arb_usd_mmbtu * 3.5e6 AS breakeven_canal_usd
FROM shared_arbs JOIN route_pairs USING (pair_id) JOIN routes ON route = asia_route
JOIN netback_panel USING (route, trade_date)
