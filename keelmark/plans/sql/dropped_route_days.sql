SELECT route, trade_date, bool_or(leg = 'dest' AND settle IS NULL) AS no_dest,
    bool_or(leg = 'freight' AND settle IS NULL) AS no_freight, bool_or(needs_fx AND x.eurusd IS NULL) AS no_fx,
    count(late) > 0 AS look_ahead
FROM asof_settles JOIN routes USING (route) JOIN asof_fx x USING (trade_date)
LEFT JOIN (SELECT DISTINCT route, trade_date, true AS late FROM gate_lookahead) USING (route, trade_date)
ANTI JOIN netback_panel USING (route, trade_date)
GROUP BY route, trade_date
