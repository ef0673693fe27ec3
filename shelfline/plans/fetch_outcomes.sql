-- Each requested URL of a run classed by its last attempt: ok, retryable, exhausted or failed.
WITH c AS (
    SELECT DISTINCT ON (capture_id) * FROM captures
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY source, run_id, url
                              ORDER BY attempt DESC, fetched_at DESC, capture_id DESC) AS rn,
           count(*) OVER (PARTITION BY source, run_id, url) AS attempts,
           (status IS NULL OR status IN (408, 429, 500, 502, 503, 504, 522, 524)) AS retryable
    FROM c
)
SELECT r.source, r.run_id, r.url, r.attempts, r.status AS last_status,
       CASE WHEN r.status BETWEEN 200 AND 299 THEN 'ok'
            WHEN r.retryable AND r.attempt <= s.max_retries THEN 'retryable'
            WHEN r.retryable THEN 'exhausted'
            ELSE 'failed' END AS outcome
FROM ranked r LEFT JOIN sources s ON s.source = r.source
WHERE r.rn = 1
