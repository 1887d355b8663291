WITH merged AS (
    SELECT market AS home, contract, trade_date, price AS settle, knowable_at AS settle_timestamp_utc
    FROM (${upsert_price_store})
), rebuilt AS (
    WITH lng_futures_daily AS (FROM merged WHERE home = 'lng'),
        freight_futures_daily AS (FROM merged WHERE home = 'freight'),
        fx_daily AS (
            SELECT trade_date, settle AS eurusd, settle_timestamp_utc AS available_timestamp_utc FROM merged
                WHERE home = 'fx')
    SELECT * FROM (${panel_inputs})
)
SELECT route, trade_date,
    CASE WHEN o.inputs IS NULL THEN 'inserted' WHEN n.inputs IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
    o.netback AS old_netback, n.netback AS new_netback, o.staleness AS old_staleness, n.staleness AS new_staleness
FROM (${panel_inputs}) o FULL JOIN rebuilt n USING (route, trade_date)
WHERE o.inputs IS DISTINCT FROM n.inputs
