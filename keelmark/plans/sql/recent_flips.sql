SELECT *, (row_number() OVER (PARTITION BY pair_id ORDER BY trade_date))::INT AS flip_no
FROM (SELECT * FROM arb_flips QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY trade_date DESC) <= 10)
