WITH closes AS (
    SELECT trade_date AS day, unnest(['singapore', 'amsterdam', 'new_york']) AS market_close,
        unnest([timezone('Asia/Singapore', trade_date + TIME '16:30'),
                timezone('Europe/Amsterdam', trade_date + TIME '17:00'), asof_timestamp_utc]) AS close_utc
    FROM trade_date_grid
), carried AS (
    SELECT market, contract, trade_date, settle, settle_timestamp_utc, unnest(range(6))::INT AS age FROM all_futures
    UNION ALL SELECT 'fx', '', trade_date, eurusd, available_timestamp_utc, unnest(range(1, 6))::INT FROM fx_daily
), visible AS (
    SELECT market, contract, day, market_close, close_utc, min(age) AS age, arg_min(settle, age) AS settle
    FROM carried JOIN closes ON day = trade_date + age AND settle_timestamp_utc <= close_utc
    GROUP BY ALL
)
SELECT route, trade_date, d.market_close, d.close_utc,
    greatest(d.age, f.age, IF(needs_fx, x.age, 0)) AS max_staleness_days,
    (d.settle * IF(needs_fx, x.settle / 3.412142, 1) - regas_usd_mmbtu) * pow(0.9985, laden_days)
        - (f.settle * (2 * laden_days + 2) + canal_usd + 2e5) / 3.5e6 AS netback_usd_mmbtu
FROM cargo_contract_schedule JOIN routes USING (route)
JOIN visible d ON d.market = 'lng' AND d.contract = dest_contract AND d.day = trade_date
JOIN visible f ON f.market = 'freight' AND f.contract = freight_contract AND f.close_utc = d.close_utc
LEFT JOIN (SELECT * FROM visible WHERE market = 'fx') x ON x.close_utc = d.close_utc
WHERE x.settle IS NOT NULL OR NOT needs_fx
