SELECT origin, trade_date, count(*) OVER (PARTITION BY origin, trade_date) AS priced_routes,
    route AS best_route, netback_usd_mmbtu AS best_netback, lead(route) OVER ranking AS runner_up,
    netback_usd_mmbtu - lead(netback_usd_mmbtu) OVER ranking AS margin
FROM netback_panel JOIN routes USING (route)
WHERE origin IS NOT NULL
WINDOW ranking AS (PARTITION BY origin, trade_date ORDER BY netback_usd_mmbtu DESC, route)
QUALIFY row_number() OVER ranking = 1
