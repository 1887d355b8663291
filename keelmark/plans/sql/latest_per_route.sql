SELECT DISTINCT ON (route) route, trade_date, dest_contract, freight_contract,
    round(netback_usd_mmbtu, 3) AS netback_usd_mmbtu, max_staleness_days
FROM netback_panel ORDER BY route, trade_date DESC
