SELECT market, contract, trade_date AS last_before,
    lead(trade_date) OVER (PARTITION BY market, contract ORDER BY trade_date) AS first_after,
    (first_after - last_before - 6)::INT AS uncovered_days
FROM all_futures QUALIFY uncovered_days > 0
