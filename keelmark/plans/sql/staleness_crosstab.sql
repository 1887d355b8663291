SELECT route, count(*) FILTER (age = 0) AS age_0, count(*) FILTER (age = 1) AS age_1,
    count(*) FILTER (age = 2) AS age_2,
    count(*) FILTER (age = 3) AS age_3, count(*) FILTER (age = 4) AS age_4, count(*) FILTER (age = 5) AS age_5
FROM (SELECT route, max_staleness_days AS age FROM netback_panel) GROUP BY route
