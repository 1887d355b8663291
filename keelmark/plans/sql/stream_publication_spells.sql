WITH marked AS (
    SELECT *, epoch_us(settle_timestamp_utc) - epoch_us(lag(settle_timestamp_utc) OVER history) > 432e9 AS breaks
    FROM all_futures WINDOW history AS (PARTITION BY market, product ORDER BY settle_timestamp_utc)
)
SELECT market, product, min(settle_timestamp_utc) AS first_print_at, max(settle_timestamp_utc) AS last_print_at,
    count(*) AS prints
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY market, product ORDER BY settle_timestamp_utc) AS spell
    FROM marked)
GROUP BY market, product, spell
