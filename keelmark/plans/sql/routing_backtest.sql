WITH months AS (
    SELECT pair_id, date_trunc('month', trade_date)::DATE AS trade_month,
        min(trade_date) AS decided_on, max(trade_date) AS valued_on
    FROM shared_arbs GROUP BY ALL HAVING count(*) > 1
)
SELECT m.*, IF(a.arb_usd_mmbtu > 0, 'Asia', 'Europe') AS choice,
    greatest(a.netback_asia, a.netback_europe) AS netback_at_decision,
    IF(choice = 'Asia', b.netback_asia, b.netback_europe) AS netback_at_end,
    3.5e6 * (greatest(b.netback_asia, b.netback_europe) - netback_at_end) AS regret_usd
FROM months m
JOIN shared_arbs a ON a.pair_id = m.pair_id AND a.trade_date = decided_on
JOIN shared_arbs b ON b.pair_id = m.pair_id AND b.trade_date = valued_on
