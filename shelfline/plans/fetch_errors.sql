-- Failed fetch attempts per source, run, kind (blocked, http_error, exception) and detail.
WITH c AS (
    SELECT DISTINCT ON (capture_id) * FROM captures
), classed AS (
    SELECT source, run_id,
           CASE WHEN status IS NULL THEN 'exception'
                WHEN status = 403 THEN 'blocked'
                WHEN status >= 400 THEN 'http_error' END AS kind,
           CASE WHEN status IS NULL THEN coalesce(error, '') ELSE CAST(status AS VARCHAR) END AS detail
    FROM c
)
SELECT source, run_id, kind, detail, count(*) AS n
FROM classed
WHERE kind IS NOT NULL
GROUP BY source, run_id, kind, detail
