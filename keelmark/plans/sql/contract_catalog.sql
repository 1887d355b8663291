WITH names AS (
    SELECT folder, file_name, count(DISTINCT file_id) AS file_count,
        regexp_extract(file_name, '(?s)^(.*)([FGHJKMNQUVXZ])([0-9]{4})[.]csv$', ['product', 'code', 'year']) AS part
    FROM price_files
    WHERE folder IN ('lng', 'freight') AND suffix(file_name, '.csv')
    GROUP BY folder, file_name
), judged AS (
    SELECT n.*, p.product, p.cutoff_months, p.cutoff_days,
        CASE WHEN p.product IS NULL THEN 'bad_symbol' WHEN p.folder <> n.folder THEN 'wrong_folder' ELSE 'ok' END
            AS status
    FROM names n
    LEFT JOIN market_products p ON p.product = part.product AND TRY_CAST(part.year AS INT) BETWEEN 1678 AND 2261
)
SELECT folder, file_name, file_count, status, IF(status = 'ok', product, NULL) AS product,
    IF(status = 'ok', make_date(TRY_CAST(part.year AS INT), instr('FGHJKMNQUVXZ', part.code), 1), NULL)
        AS delivery_month,
    (delivery_month + to_months(cutoff_months))::DATE + cutoff_days AS cutoff_date
FROM judged
