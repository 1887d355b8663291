SELECT market, contract, min(trade_date) AS first_date, max(trade_date) AS last_date, settle, count(*) AS prints
FROM (
    SELECT *, row_number() OVER (PARTITION BY market, contract ORDER BY trade_date)
        - row_number() OVER (PARTITION BY market, contract, settle ORDER BY trade_date) AS island
    FROM all_futures
)
GROUP BY market, contract, settle, island HAVING count(*) >= 5
