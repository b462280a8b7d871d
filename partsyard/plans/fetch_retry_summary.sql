-- Fetch history per url: attempts, failures, last status, success, total time.
SELECT url, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE http_status IS NULL OR http_status >= 500) AS BIGINT) AS failures,
       arg_max(http_status, (started_at, attempt, fetch_id)) AS last_status,
       coalesce(bool_or(http_status = 200), false) AS ok,
       CAST(sum(elapsed_ms) AS BIGINT) AS total_elapsed_ms
FROM fetch_log
GROUP BY url
