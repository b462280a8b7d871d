-- Landed pages, bytes and empty pages per UTC hour of fetch time.
SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS window_start,
       CAST(count(*) AS BIGINT) AS pages,
       CAST(coalesce(sum(strlen(html)), 0) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE coalesce(html, '') = '') AS BIGINT) AS empty_pages
FROM landed_pages
GROUP BY 1
