-- Selected records without a stored result for their key on the run date (2026-03-01, UTC).
WITH targets AS (
  SELECT line_no, year, manufacturer AS make, model_name AS model, part_name, part_slug, url
  FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY line_no) AS rn
    FROM link_rows
    WHERE lower(coalesce(link_found, '')) = 'true' AND url IS NOT NULL AND url <> ''
  ) AS t
  WHERE rn = 1
), records AS (
  SELECT line_no, url,
         regexp_replace(coalesce(make, 'None') || '_' || coalesce(year, 'None') || '_' || coalesce(model, 'None')
                        || '_' || coalesce(part_slug, 'None'), '[^A-Za-z0-9_]', '_', 'g') AS record_key
  FROM targets
  WHERE lower(coalesce(part_name, '')) = 'engine assembly'
     OR strpos(lower(coalesce(part_name, '')), 'transmission') > 0
)
SELECT line_no, record_key, url FROM records
WHERE record_key NOT IN (
  SELECT record_key FROM record_results
  WHERE CAST(finished_at AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-01'
)
