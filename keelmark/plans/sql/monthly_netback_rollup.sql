SELECT (grouping(trade_month) + grouping(basin) + grouping(origin))::INT AS rollup_level, trade_month, basin, origin,
    count(*) AS route_days, count(DISTINCT route) AS route_count, avg(netback_usd_mmbtu) AS mean_netback,
    min(netback_usd_mmbtu) AS min_netback, max(netback_usd_mmbtu) AS max_netback
FROM (SELECT *, date_trunc('month', trade_date)::DATE AS trade_month FROM netback_panel JOIN routes USING (route))
GROUP BY ROLLUP (trade_month, basin, origin) HAVING count(*) > 0
