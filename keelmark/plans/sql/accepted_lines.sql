SELECT v.folder AS market, v.file_name, IF(v.folder = 'fx', 'EURUSD', v.file_name[:-5]) AS contract,
    c.product, c.delivery_month, file_id, f.landed_at, l.trade_date, l.settle,
    IF(v.folder = 'fx', timezone('America/New_York', l.trade_date + 1 + TIME '17:00'), i.instant) AS knowable_at
FROM file_verdicts v
JOIN (SELECT DISTINCT file_id, landed_at FROM price_files) f USING (file_id)
JOIN parse_price_lines l USING (file_id)
LEFT JOIN contract_catalog c USING (folder, file_name)
LEFT JOIN market_products p USING (product)
LEFT JOIN settle_instants i USING (settle_zone, settle_minute, trade_date)
WHERE verdict = 'accepted'
