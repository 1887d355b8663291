SELECT product, trade_date, status, instant AS settle_timestamp_utc,
    ((epoch(timezone('America/New_York', trade_date + TIME '17:00')) - epoch(instant)) / 60)::INT
        AS minutes_before_anchor
FROM market_products JOIN settle_instants USING (settle_zone, settle_minute)
WHERE year(trade_date) = 2024
