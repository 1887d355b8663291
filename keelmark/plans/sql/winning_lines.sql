SELECT * FROM accepted_lines
QUALIFY row_number() OVER (PARTITION BY market, contract, trade_date ORDER BY landed_at DESC, file_id DESC) = 1
