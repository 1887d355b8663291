SELECT product, contract, delivery_month, trade_date, knowable_at AS settle_timestamp_utc, settle
FROM winning_lines WHERE market = 'freight'
