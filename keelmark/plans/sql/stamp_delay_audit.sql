SELECT market, product, count(*) AS prints,
    count(*) FILTER (settle_timestamp_utc > timezone('America/New_York', trade_date + TIME '17:00')) AS after_anchor,
    count(*) FILTER (floor(epoch(settle_timestamp_utc) - epoch(instant)) > 0) AS late_prints,
    max(floor(epoch(settle_timestamp_utc) - epoch(instant)))::BIGINT AS max_delay_seconds
FROM all_futures
LEFT JOIN market_products USING (product)
LEFT JOIN settle_instants USING (settle_zone, settle_minute, trade_date)
GROUP BY ALL
