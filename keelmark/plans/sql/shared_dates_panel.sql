SELECT pair_id, side, trade_date, route, dest_contract, freight_contract, dest_price_usd_mmbtu, max_staleness_days,
    netback_usd_mmbtu
FROM (SELECT pair_id, unnest(['asia', 'europe']) AS side, unnest([asia_route, europe_route]) AS route FROM route_pairs)
JOIN shared_arbs USING (pair_id)
JOIN netback_panel USING (route, trade_date)
