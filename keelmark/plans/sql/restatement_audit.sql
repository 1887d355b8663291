WITH early_lng AS (SELECT * FROM lng_futures_daily WHERE settle_timestamp_utc <= TIMESTAMPTZ '2023-03-22 21:00:00+00'),
early_freight AS (SELECT * FROM freight_futures_daily
    WHERE settle_timestamp_utc <= TIMESTAMPTZ '2023-03-22 21:00:00+00'),
early_fx AS (SELECT * FROM fx_daily WHERE available_timestamp_utc <= TIMESTAMPTZ '2023-03-22 21:00:00+00'),
earlier AS (
    WITH lng_futures_daily AS (FROM early_lng), freight_futures_daily AS (FROM early_freight),
        fx_daily AS (FROM early_fx)
    SELECT * FROM (${netback_panel})
)
SELECT route, trade_date, b.netback_usd_mmbtu AS netback_before, a.netback_usd_mmbtu AS netback_after,
    CASE WHEN netback_before = netback_after THEN 'same' WHEN netback_before <> netback_after THEN 'changed'
         WHEN netback_before IS NULL THEN 'added' ELSE 'lost' END AS status
FROM earlier b FULL JOIN (${netback_panel}) a USING (route, trade_date)
WHERE trade_date <= DATE '2023-03-22'
