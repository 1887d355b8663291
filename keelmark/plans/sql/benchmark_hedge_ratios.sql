WITH observed AS (
    SELECT route, netback_change AS y, j.log_return AS a, t.log_return AS b
    FROM netback_attribution JOIN front_month_returns j USING (trade_date) JOIN front_month_returns t USING (trade_date)
    WHERE NOT rolled AND j.product = 'JKM' AND t.product = 'TTF'
), partialled AS (
    SELECT *, a - b * regr_slope(a, b) OVER (PARTITION BY route) AS a_alone,
        b - a * regr_slope(b, a) OVER (PARTITION BY route) AS b_alone
    FROM observed
), fitted AS (
    SELECT route, regr_slope(y, a_alone) AS beta_jkm, regr_slope(y, b_alone) AS beta_ttf
    FROM partialled WHERE isfinite(a_alone + b_alone) GROUP BY route HAVING pow(corr(a, b), 2) < 1 - 1e-12
)
SELECT route, count(*) AS observations, avg(y - beta_jkm * a - beta_ttf * b) AS intercept, beta_jkm, beta_ttf,
    IF(min(y) < max(y), 1 - var_pop(y - beta_jkm * a - beta_ttf * b) / var_pop(y), NULL) AS r_squared
FROM observed LEFT JOIN fitted USING (route)
GROUP BY route, beta_jkm, beta_ttf HAVING count(*) >= 30
