-- Fetch attempts, failures and 404s in 30-minute windows starting every
-- 10 minutes (UTC): each attempt falls in the three windows starting 0, 10
-- and 20 minutes before the start of its 10-minute slot.
WITH slots AS (
    SELECT time_bucket(INTERVAL '10 minutes', started_at AT TIME ZONE 'UTC') AS slot, http_status
    FROM fetch_log
),
windows AS (
    SELECT slot - k * INTERVAL '10 minutes' AS window_start, http_status
    FROM slots, (VALUES (0), (1), (2)) AS back(k)
)
SELECT window_start,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE http_status IS NULL OR http_status >= 500) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE http_status = 404) AS BIGINT) AS not_found
FROM windows
GROUP BY window_start
