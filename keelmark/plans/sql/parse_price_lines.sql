WITH split AS (
    SELECT file_id, string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)) AS parts
    FROM (SELECT DISTINCT * FROM price_files)
    WHERE suffix(file_name, '.csv')
), numbered AS (
    SELECT file_id, generate_subscripts(parts, 1)::INT AS line_no, regexp_replace(unnest(parts), '\r$', '') AS line
    FROM split
), fields AS (
    SELECT file_id, line_no, string_split(line, ',') AS parts, parts[1] AS day, trim(parts[2], ' ') AS amount
    FROM numbered
    WHERE trim(line, ' ') <> ''
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9][0-9]?-[0-9][0-9]?') THEN TRY_CAST(day AS DATE) END AS as_date,
        CASE WHEN regexp_full_match(amount, '[-+]?([0-9]+[.]?|[0-9]*[.][0-9]+)([eE][-+]?[0-9]+)?')
             THEN TRY_CAST(amount AS DOUBLE) END AS as_number
    FROM fields
), judged AS (
    SELECT *, CASE
        WHEN list_has_any([day, coalesce(amount, '')], ['', 'nan', 'NaN', 'NA', 'N/A', 'null', 'NULL', 'None'])
            THEN 'blank'
        WHEN len(parts) = 2 AND year(as_date) BETWEEN 1678 AND 2261 AND isfinite(as_number) THEN NULL
        ELSE 'unparseable' END AS fault
    FROM typed
)
SELECT file_id, line_no, IF(fault IS NULL, as_date, NULL) AS trade_date, IF(fault IS NULL, as_number, NULL) AS settle,
    fault
FROM judged
