SELECT market, product, count(s.settle + f.settle) AS matched,
    count(*) FILTER (f.settle IS NULL) AS only_stored, count(*) FILTER (s.settle IS NULL) AS only_files,
    count(*) FILTER (abs(s.settle - f.settle) > 1e-9) AS differing, max(abs(s.settle - f.settle)) AS max_abs_diff
FROM all_futures s
FULL JOIN (SELECT * FROM winning_lines WHERE market <> 'fx') f USING (market, product, contract, trade_date)
GROUP BY ALL
