SELECT pair_id, trade_date, previous_date, round(s.previous_arb, 3) AS previous_arb,
    round(s.arb_usd_mmbtu, 3) AS arb_usd_mmbtu, IF(s.arb_usd_mmbtu > 0, 'Asia', 'Europe') AS now_pays_more
FROM shared_arbs s WHERE sign(s.arb_usd_mmbtu) <> sign(s.previous_arb)
