SELECT route, s.trade_date, leg, s.contract, price_date, s.settle, local_median, netback_usd_mmbtu,
    (s.settle - local_median) * CASE leg
        WHEN 'dest' THEN pow(0.9985, laden_days) * IF(needs_fx, eurusd / 3.412142, 1)
        ELSE -(2 * laden_days + 2) / 3.5e6
    END AS netback_error
FROM netback_panel
JOIN asof_settles s USING (route, trade_date)
JOIN routes USING (route)
JOIN price_spike_screen p
    ON p.market = IF(leg = 'dest', 'lng', 'freight') AND p.contract = s.contract AND p.trade_date = s.price_date
