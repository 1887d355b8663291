SELECT file_id, file_name, trade_date,
    count(*) AS copies, count(DISTINCT settle) AS distinct_settles, min(line_no) AS first_line_no
FROM (SELECT DISTINCT file_id, file_name FROM price_files) JOIN parse_price_lines USING (file_id)
WHERE fault IS NULL
GROUP BY ALL HAVING count(*) > 1
