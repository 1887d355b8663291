SELECT market, product, unit, contract,
    (row_number() OVER (PARTITION BY market, contract ORDER BY trade_date))::INT AS bar_no,
    (count(*) OVER (PARTITION BY market, contract))::INT AS bars, trade_date, settle
FROM all_futures LEFT JOIN market_products USING (product)
