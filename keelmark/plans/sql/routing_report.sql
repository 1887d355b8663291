WITH sides AS (
    SELECT pair_id, count(netback_asia) AS asia_dates, count(netback_europe) AS europe_dates
    FROM route_pairs LEFT JOIN arb_spread USING (pair_id) GROUP BY pair_id
)
SELECT pair_id, asia_dates, europe_dates, count(trade_date) AS shared_dates,
    min(trade_date) AS first_shared, max(trade_date) AS last_shared,
    avg(netback_asia) AS mean_netback_asia, avg(netback_europe) AS mean_netback_europe, avg(arb_usd_mmbtu) AS mean_arb,
    count(*) FILTER (sign(arb_usd_mmbtu) <> sign(previous_arb)) AS flips
FROM sides LEFT JOIN shared_arbs USING (pair_id)
GROUP BY ALL
