SELECT market, product, count(DISTINCT contract) AS contracts, count(*) AS prints,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM all_futures GROUP BY ALL
