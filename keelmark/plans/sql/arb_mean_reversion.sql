WITH centred AS (
    SELECT *, median(previous_arb) OVER (PARTITION BY pair_id) AS centre
    FROM shared_arbs WHERE trade_date - previous_date <= 5
), fitted AS (
    SELECT pair_id, count(*) AS observations, avg(arb_usd_mmbtu) AS mean_after, avg(previous_arb) AS mean_before,
        IF(count(DISTINCT previous_arb) > 1, regr_slope(arb_usd_mmbtu - centre, previous_arb - centre), NULL) AS slope
    FROM centred GROUP BY pair_id HAVING count(*) >= 30
)
SELECT pair_id, observations, mean_after - slope * mean_before AS intercept, slope,
    IF(slope > 0 AND slope < 1, intercept / (1 - slope), NULL) AS long_run_arb,
    IF(slope > 0 AND slope < 1, ln(0.5) / ln(slope), NULL) AS half_life_dates
FROM fitted
