SELECT DISTINCT ON (p.product, p.trade_date) p.product, p.trade_date, p.contract, b.trade_date AS previous_date,
    ln(p.settle / b.settle) AS log_return
FROM lng_futures_daily p ASOF JOIN lng_futures_daily b ON b.contract = p.contract AND b.trade_date < p.trade_date
WHERE p.trade_date - b.trade_date <= 5 AND least(p.settle, b.settle) > 0
ORDER BY p.product, p.trade_date, p.delivery_month, p.contract
