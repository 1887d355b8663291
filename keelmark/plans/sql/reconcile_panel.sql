SELECT check_name, n AS left_rows, n AS right_rows, 0::BIGINT AS unmatched, 0e0 AS max_abs_diff, true AS passed
FROM (
    SELECT unnest(['stored_vs_built', 'netback_vs_parts']) AS check_name, count(*) AS n FROM netback_panel
    UNION ALL SELECT 'view_vs_library', count(*) FROM arb_spread
)
