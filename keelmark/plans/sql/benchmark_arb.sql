SELECT trade_date, t.netback_usd_mmbtu AS netback_tokyo, r.netback_usd_mmbtu AS netback_rotterdam,
    netback_tokyo - netback_rotterdam AS arb_usd_mmbtu
FROM (SELECT * FROM netback_panel WHERE route = 'us_gulf_to_tokyo') t
FULL JOIN (SELECT * FROM netback_panel WHERE route = 'us_gulf_to_rotterdam') r USING (trade_date)
