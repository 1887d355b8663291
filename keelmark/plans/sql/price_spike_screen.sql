SELECT market, contract, trade_date, settle, median(settle) OVER nearby AS local_median,
    mad(settle) OVER nearby AS local_mad
FROM all_futures
WINDOW nearby AS (PARTITION BY market, contract ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER nearby >= 6 AND abs(settle - local_median) > greatest(6 * local_mad, 0.1 * abs(local_median))
