WITH islands AS (
    SELECT *, IF(arb_usd_mmbtu > 0, 'Asia', 'Europe') AS pays_more,
        row_number() OVER (PARTITION BY pair_id ORDER BY trade_date)
            - row_number() OVER (PARTITION BY pair_id, arb_usd_mmbtu > 0 ORDER BY trade_date) AS island
    FROM shared_arbs
)
SELECT pair_id, (row_number() OVER (PARTITION BY pair_id ORDER BY min(trade_date)))::INT AS regime_no, pays_more,
    min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS shared_dates,
    avg(arb_usd_mmbtu) AS mean_arb, max(abs(arb_usd_mmbtu)) AS peak_abs_arb
FROM islands GROUP BY pair_id, pays_more, island
