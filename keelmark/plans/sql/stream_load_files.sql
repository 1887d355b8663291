SELECT market, contract, trade_date, settle AS price, knowable_at, file_id FROM winning_lines
