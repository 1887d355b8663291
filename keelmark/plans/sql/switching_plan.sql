-- The fewest changes of any best plan is the rate at which the best value falls as the fee rises.
WITH histories AS (
    SELECT pair_id, count(*) AS shared_dates, list([arb_usd_mmbtu, 0] ORDER BY trade_date) AS gains,
        sum(netback_asia) AS asia, sum(netback_europe) AS europe,
        sum(greatest(netback_asia, netback_europe)) AS free_value
    FROM shared_arbs GROUP BY pair_id
), solved AS (
    SELECT *, list_max(list_reduce(
        gains, lambda ends, gain: [greatest(ends[1], ends[2] - fee) + gain[1], greatest(ends[2], ends[1] - fee)]
    )) AS best_gain
    FROM (SELECT *, unnest([0.25e0, 0.25 + 1e-8]) AS fee FROM histories)
)
SELECT pair_id, shared_dates, europe + max(best_gain) AS best_value,
    round((max(best_gain) - min(best_gain)) / 1e-8)::BIGINT AS switches,
    greatest(asia, europe) AS stay_value, free_value
FROM solved GROUP BY pair_id, shared_dates, asia, europe, free_value
