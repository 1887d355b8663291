SELECT trade_date, knowable_at AS available_timestamp_utc, settle AS eurusd FROM winning_lines WHERE market = 'fx'
