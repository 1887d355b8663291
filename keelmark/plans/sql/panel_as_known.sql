WITH schedule AS (
    WITH lng_futures_daily AS (FROM load_lng_futures) SELECT * FROM (${cargo_contract_schedule})
), known AS (
    SELECT market, contract, day, settle, day - trade_date AS age,
        knowable_at <= timezone('America/New_York', day + TIME '17:00') AS in_time
    FROM (SELECT *, trade_date + unnest(range((market = 'fx')::INT, 6))::INT AS day FROM accepted_lines)
    WHERE landed_at <= timezone('America/New_York', day + TIME '17:00')
    QUALIFY row_number() OVER (PARTITION BY market, contract, day ORDER BY trade_date DESC, landed_at DESC,
        file_id DESC) = 1
)
SELECT s.route, s.trade_date, greatest(d.age, f.age, IF(needs_fx, x.age, 0))::INT AS max_staleness_days,
    (d.settle * IF(needs_fx, x.settle / 3.412142, 1) - regas_usd_mmbtu) * pow(0.9985, laden_days)
        - (f.settle * (2 * laden_days + 2) + canal_usd + 2e5) / 3.5e6 AS netback_as_known,
    p.netback_usd_mmbtu AS netback_final
FROM schedule s JOIN routes USING (route)
JOIN known d ON d.market = 'lng' AND d.contract = s.dest_contract AND d.day = s.trade_date
JOIN known f ON f.market = 'freight' AND f.contract = s.freight_contract AND f.day = s.trade_date
LEFT JOIN (SELECT * FROM known WHERE market = 'fx') x ON x.day = s.trade_date
LEFT JOIN rebuild_store p ON p.route = s.route AND p.trade_date = s.trade_date
WHERE d.in_time AND f.in_time AND (x.in_time OR NOT needs_fx)
