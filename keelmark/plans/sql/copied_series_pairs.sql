SELECT market, product, a.contract AS contract_a, b.contract AS contract_b, count(*) AS common_dates,
    count(*) FILTER (a.settle = b.settle) AS equal_dates,
    min(trade_date) FILTER (a.settle = b.settle) AS first_equal,
        max(trade_date) FILTER (a.settle = b.settle) AS last_equal
FROM all_futures a JOIN all_futures b USING (market, product, trade_date)
WHERE a.contract < b.contract
GROUP BY ALL HAVING equal_dates >= 10
