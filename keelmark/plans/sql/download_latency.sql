WITH first_seen AS (
    SELECT market, coalesce(product, contract) AS product, contract, trade_date, knowable_at,
        min(landed_at) AS landed_at
    FROM accepted_lines GROUP BY ALL
), waits AS (
    SELECT *, (epoch(landed_at) - epoch(knowable_at)) / 3600 AS hours,
        [timezone('America/New_York', trade_date + n + TIME '17:00') FOR n IN [-1, 0, 1, 2]] AS anchors
    FROM first_seen
)
SELECT market, product, count(*) AS prints,
    count(*) FILTER (landed_at > list_min([a FOR a IN anchors IF a >= knowable_at])) AS missed_anchor,
    avg(hours) AS mean_hours, max(hours) AS max_hours
FROM waits GROUP BY ALL
