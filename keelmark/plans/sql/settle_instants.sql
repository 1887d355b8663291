-- Every clock on every date in use. A wall time is tried under the offsets of the days around it.
WITH days AS (
    SELECT trade_date FROM parse_price_lines WHERE fault IS NULL
    UNION SELECT trade_date FROM all_futures
    UNION SELECT unnest(range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE
), walls AS (
    SELECT settle_zone, settle_minute, unnest((SELECT list(trade_date) FROM days)) AS trade_date
    FROM (SELECT DISTINCT settle_zone, settle_minute FROM market_products)
), readings AS (
    SELECT *, trade_date + to_minutes(settle_minute) AS wall,
        timezone(settle_zone, wall - INTERVAL 36 HOUR) + INTERVAL 36 HOUR AS old_offset,
        timezone(settle_zone, wall + INTERVAL 36 HOUR) - INTERVAL 36 HOUR AS new_offset,
        timezone(settle_zone, old_offset) = wall AS old_fits,
        timezone(settle_zone, new_offset) = wall AS new_fits
    FROM walls
)
SELECT settle_zone, settle_minute, trade_date,
    CASE WHEN NOT (old_fits OR new_fits) THEN 'skipped'
         WHEN old_fits AND new_fits AND old_offset <> new_offset THEN 'ambiguous' ELSE 'ok' END AS status,
    CASE status
        WHEN 'ok' THEN IF(old_fits, old_offset, new_offset)
        WHEN 'skipped' THEN list_min([
            t FOR t IN generate_series(new_offset, old_offset, INTERVAL 1 SECOND) IF timezone(settle_zone, t) > wall])
    END AS instant
FROM readings
