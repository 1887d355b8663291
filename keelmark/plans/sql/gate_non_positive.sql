SELECT file_id, file_name, line_no, trade_date, settle
FROM (SELECT DISTINCT file_id, file_name FROM price_files WHERE folder = 'lng') JOIN parse_price_lines USING (file_id)
WHERE settle <= 0
