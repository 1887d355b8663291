SELECT market, product, trade_date,
    (row_number() OVER (PARTITION BY market, product, trade_date ORDER BY delivery_month, contract))::INT AS tenor_no,
    contract, delivery_month, settle
FROM all_futures
WHERE trade_date IN (DATE '2022-06-14', DATE '2023-01-12')
    AND IF(market = 'lng', product IN (SELECT dest_product FROM routes),
        product IN (SELECT freight_product FROM routes))
