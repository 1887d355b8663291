WITH landed AS (
    SELECT DISTINCT file_id, folder, timezone('UTC', landed_at)::DATE AS landed_date,
        IF(folder = 'fx', file_name = 'eurusd_daily.csv', suffix(file_name, '.csv')) AS loadable
    FROM price_files
), days AS (
    SELECT unnest(generate_series(min(landed_date), max(landed_date), INTERVAL 1 DAY))::DATE AS landed_date FROM landed
)
SELECT folder, landed_date, count(*) FILTER (loadable) AS loadable_files, count(*) FILTER (NOT loadable) AS other_files,
    loadable_files = 0 AS no_input
FROM (SELECT unnest(['lng', 'freight', 'fx']) AS folder, landed_date FROM days)
LEFT JOIN landed USING (folder, landed_date)
GROUP BY folder, landed_date
