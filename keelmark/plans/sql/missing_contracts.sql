SELECT market, contract, count(DISTINCT route) AS route_count, count(*) AS route_days,
    min(trade_date) AS first_needed, max(trade_date) AS last_needed
FROM (
    SELECT route, trade_date, unnest(['lng', 'freight']) AS market,
        unnest([dest_contract, freight_contract]) AS contract
    FROM cargo_contract_schedule
) ANTI JOIN all_futures USING (market, contract)
GROUP BY ALL
