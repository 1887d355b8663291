SELECT route, count(*) AS compared_days, avg(shift) AS mean_shift, avg(abs(shift)) AS mean_abs_shift,
    max(abs(shift)) AS max_abs_shift
FROM (
    SELECT route, dest_settle * (x.eurusd - a.eurusd) / 3.412142 * pow(0.9985, laden_days) AS shift
    FROM aligned_prices a JOIN routes USING (route) JOIN fx_daily x USING (trade_date) WHERE needs_fx
)
GROUP BY route
