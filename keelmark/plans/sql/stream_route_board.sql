SELECT DISTINCT ON (route) route, trade_date, dest_contract, freight_contract, max_staleness_days, netback_usd_mmbtu
FROM rebuild_store ORDER BY route, trade_date DESC
