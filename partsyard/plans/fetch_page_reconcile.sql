-- Successful fetches without a landed page, and landed pages without a logged success.
WITH ok AS (SELECT DISTINCT url FROM fetch_log WHERE http_status = 200),
     landed AS (SELECT DISTINCT url FROM landed_pages)
SELECT url, 'fetched_not_landed' AS issue FROM ok WHERE url NOT IN (SELECT url FROM landed)
UNION ALL
SELECT url, 'landed_not_logged' FROM landed WHERE url NOT IN (SELECT url FROM ok)
