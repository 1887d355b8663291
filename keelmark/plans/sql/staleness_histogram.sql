SELECT route, max_staleness_days, count(*) AS row_count FROM netback_panel GROUP BY ALL
