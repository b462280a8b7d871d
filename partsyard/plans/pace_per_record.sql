-- Seconds per scraped page of every stored record result.
SELECT record_key, finished_at AT TIME ZONE 'UTC' AS finished_at, pages_scraped, record_runtime_seconds,
       CASE WHEN record_runtime_seconds IS NULL THEN NULL
            WHEN coalesce(pages_scraped, 0) = 0 THEN 0.0
            ELSE round(record_runtime_seconds / pages_scraped, 2) END AS seconds_per_page
FROM record_results
