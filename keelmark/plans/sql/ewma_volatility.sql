SELECT product, trade_date, len(squares)::INT AS returns_seen,
    sqrt(252 * list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square)) AS annual_volatility
FROM (
    SELECT *, list(log_return * log_return) OVER (PARTITION BY product ORDER BY trade_date) AS squares
    FROM front_month_returns
)
