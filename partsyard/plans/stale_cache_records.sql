-- Record keys whose newest stored run is older than 14 days before 2026-04-01 UTC.
SELECT record_key, max(finished_at) AT TIME ZONE 'UTC' AS last_finished_at, CAST(count(*) AS BIGINT) AS n_runs,
       arg_max(pages_scraped, (finished_at, url)) AS last_pages
FROM record_results
GROUP BY record_key
HAVING max(finished_at) < TIMESTAMPTZ '2026-03-18 00:00:00+00'
