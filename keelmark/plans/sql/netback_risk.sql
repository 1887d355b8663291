WITH steps AS (
    SELECT route, netback_usd_mmbtu - min(netback_usd_mmbtu) OVER (PARTITION BY route ORDER BY trade_date DESC) AS fall,
        IF(lag((dest_contract, freight_contract)) OVER history = (dest_contract, freight_contract),
           netback_usd_mmbtu - lag(netback_usd_mmbtu) OVER history, NULL) AS move
    FROM netback_panel WINDOW history AS (PARTITION BY route ORDER BY trade_date)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY route ORDER BY move NULLS LAST)
        <= ceil(count(move) OVER (PARTITION BY route) / 20) AS in_tail
    FROM steps
)
SELECT route, count(move) AS moves, -3.5e6 * max(move) FILTER (in_tail) AS var_95_usd,
    -3.5e6 * avg(move) FILTER (in_tail) AS shortfall_95_usd, 3.5e6 * max(fall) AS max_drawdown_usd
FROM ranked GROUP BY route HAVING count(move) >= 20
