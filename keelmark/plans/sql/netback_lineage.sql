SELECT route, taken.trade_date, leg, series, price_date, w.settle AS price, w.file_id, line_no, landed_at, disputed,
    netback_usd_mmbtu
FROM (
    WITH lng_futures_daily AS (FROM load_lng_futures), freight_futures_daily AS (FROM load_freight_futures),
        fx_daily AS (FROM load_fx_rates)
    SELECT route, trade_date, unnest(['dest', 'freight', 'fx']) AS leg,
        unnest([dest_contract, freight_contract, 'eurusd_daily']) AS series,
        unnest([dest_price_date, freight_price_date, fx_price_date]) AS price_date
    FROM (${aligned_prices})
) taken
JOIN rebuild_store USING (route, trade_date)
JOIN winning_lines w ON w.file_name = series || '.csv' AND w.trade_date = price_date
JOIN parse_price_lines l ON l.file_id = w.file_id AND l.trade_date = price_date
JOIN (SELECT file_name, trade_date, count(DISTINCT settle) > 1 AS disputed FROM accepted_lines GROUP BY ALL) d
    ON d.file_name = w.file_name AND d.trade_date = price_date
