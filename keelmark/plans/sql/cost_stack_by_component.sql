WITH long AS (
    UNPIVOT (SELECT * EXCLUDE (route, shared_dates) FROM cost_stack)
    ON COLUMNS('_usd_mmbtu$') INTO NAME component VALUE mean
)
SELECT pair_id, component, a.mean AS asia, e.mean AS europe
FROM long a JOIN long e USING (pair_id, component) WHERE a.side = 'asia' AND e.side = 'europe'
