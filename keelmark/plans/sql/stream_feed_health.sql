SELECT folder, period_start, count(*) AS file_count, count(*) FILTER (verdict = 'accepted') AS accepted_files,
    file_count - accepted_files AS refused_files,
    coalesce(sum(line_count) FILTER (verdict = 'accepted'), 0)::BIGINT AS accepted_lines
FROM file_verdicts
JOIN (
    SELECT DISTINCT file_id, to_timestamp((floor(epoch(landed_at) / 21600) - unnest(range(4))) * 21600) AS period_start
    FROM price_files
) USING (file_id)
WHERE verdict <> 'ignored'
GROUP BY folder, period_start
