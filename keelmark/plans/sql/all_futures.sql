SELECT 'lng' AS market, * FROM lng_futures_daily
UNION ALL
SELECT 'freight', * FROM freight_futures_daily
