WITH ages AS (
    SELECT s.route, s.trade_date - least(d.trade_date, f.trade_date, IF(needs_fx, x.trade_date, NULL)) AS age
    FROM cargo_contract_schedule s JOIN routes USING (route)
    ASOF JOIN lng_futures_daily d ON d.contract = s.dest_contract AND d.trade_date <= s.trade_date
    ASOF JOIN freight_futures_daily f ON f.contract = s.freight_contract AND f.trade_date <= s.trade_date
    ASOF LEFT JOIN fx_daily x ON x.trade_date < s.trade_date
    WHERE greatest(d.settle_timestamp_utc, f.settle_timestamp_utc) <= s.asof_timestamp_utc
        AND (NOT needs_fx OR x.available_timestamp_utc <= s.asof_timestamp_utc)
)
SELECT route, tolerance_days, count(*) FILTER (age <= tolerance_days) AS priced_days,
    priced_days / (SELECT nullif(count(*), 0) FROM trade_date_grid) AS coverage
FROM (SELECT route, unnest(range(11))::INT AS tolerance_days FROM routes) LEFT JOIN ages USING (route)
GROUP BY route, tolerance_days
