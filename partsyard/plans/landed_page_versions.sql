-- Urls landed at least twice: exact repeats and distinct contents.
SELECT url, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(DISTINCT (coalesce(html, chr(0) || 'null'), fetched_at)) AS BIGINT) AS exact_repeats,
       CAST(count(DISTINCT coalesce(html, chr(0) || 'null')) AS BIGINT) AS versions,
       min(fetched_at) AT TIME ZONE 'UTC' AS first_fetched_at,
       max(fetched_at) AT TIME ZONE 'UTC' AS last_fetched_at
FROM landed_pages
GROUP BY url
HAVING count(*) >= 2
