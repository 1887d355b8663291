SELECT pair_id, trade_date, a.netback_usd_mmbtu AS netback_asia, e.netback_usd_mmbtu AS netback_europe,
    netback_asia - netback_europe AS arb_usd_mmbtu
FROM (SELECT * FROM route_pairs JOIN netback_panel ON route = asia_route) a
FULL JOIN (SELECT * FROM route_pairs JOIN netback_panel ON route = europe_route) e USING (pair_id, trade_date)
