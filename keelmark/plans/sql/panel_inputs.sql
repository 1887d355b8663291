SELECT route, trade_date, netback_usd_mmbtu AS netback, max_staleness_days AS staleness,
    [dest_settle, freight_settle, a.eurusd, max_staleness_days] AS inputs
FROM netback_panel JOIN aligned_prices a USING (route, trade_date, max_staleness_days)
