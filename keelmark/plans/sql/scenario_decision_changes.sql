SELECT a.scenario, pair_id, count(*) AS compared_dates,
    count(*) FILTER (arb_usd_mmbtu <= 0 AND a.netback_usd_mmbtu > e.netback_usd_mmbtu) AS to_asia,
    count(*) FILTER (arb_usd_mmbtu > 0 AND a.netback_usd_mmbtu <= e.netback_usd_mmbtu) AS to_europe,
    avg(arb_usd_mmbtu) AS mean_standard_arb, avg(a.netback_usd_mmbtu - e.netback_usd_mmbtu) AS mean_scenario_arb
FROM route_pairs JOIN shared_arbs s USING (pair_id)
JOIN scenario_netbacks a ON a.route = asia_route AND a.trade_date = s.trade_date
JOIN scenario_netbacks e ON e.route = europe_route AND e.trade_date = s.trade_date AND e.scenario = a.scenario
GROUP BY ALL
