SELECT pair_id, side, route, count(*) AS shared_dates,
    round_even(round(1000 * avg(COLUMNS('_usd_mmbtu$')), 7), 0) / 1000
FROM (SELECT pair_id, side, route, trade_date FROM shared_dates_panel) JOIN netback_panel USING (route, trade_date)
GROUP BY pair_id, side, route
