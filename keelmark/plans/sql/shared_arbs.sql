SELECT *, lag(trade_date) OVER history AS previous_date, lag(arb_usd_mmbtu) OVER history AS previous_arb
FROM arb_spread WHERE arb_usd_mmbtu IS NOT NULL
WINDOW history AS (PARTITION BY pair_id ORDER BY trade_date)
