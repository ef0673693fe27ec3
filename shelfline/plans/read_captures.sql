-- Captured responses, one row per distinct capture_id, flagged as ok, start page and body kind.
WITH c AS (
    SELECT DISTINCT ON (capture_id) * FROM captures
), flagged AS (
    SELECT c.*, coalesce(c.status BETWEEN 200 AND 299, false) AS ok, s.start_url
    FROM c LEFT JOIN sources s ON s.source = c.source
)
SELECT capture_id, source, run_id, url, final_url, fetched_at, attempt, status, ok,
       coalesce(url = start_url, false) AS at_start_url,
       CASE WHEN ok AND lower(content_type) LIKE 'application/json%' THEN 'json'
            WHEN ok AND lower(content_type) LIKE 'text/html%' THEN 'html'
            WHEN body IS NULL THEN 'none'
            ELSE 'other' END AS body_kind
FROM flagged
