SELECT * FROM (
    WITH lng_futures_daily AS (FROM load_lng_futures), freight_futures_daily AS (FROM load_freight_futures),
        fx_daily AS (FROM load_fx_rates)
    SELECT * FROM (${netback_panel})
)
