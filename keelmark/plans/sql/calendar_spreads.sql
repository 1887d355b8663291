SELECT market, product, trade_date, n.contract AS near_contract, f.contract AS far_contract,
    n.settle AS near_settle, f.settle AS far_settle, f.settle - n.settle AS spread
FROM all_futures n JOIN all_futures f USING (market, product, trade_date)
WHERE date_diff('month', n.delivery_month, f.delivery_month) = 1
