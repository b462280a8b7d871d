-- Selected records whose own URL never landed, or whose current landing has no html.
WITH targets AS (
  SELECT line_no, year, manufacturer AS make, model_name AS model, part_name, part_slug, url
  FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY line_no) AS rn
    FROM link_rows
    WHERE lower(coalesce(link_found, '')) = 'true' AND url IS NOT NULL AND url <> ''
  ) AS t
  WHERE rn = 1
),
records AS (
  SELECT line_no,
         regexp_replace(coalesce(make, 'None') || '_' || coalesce(year, 'None') || '_' || coalesce(model, 'None')
                        || '_' || coalesce(part_slug, 'None'), '[^A-Za-z0-9_]', '_', 'g') AS record_key,
         url
  FROM targets
  WHERE lower(coalesce(part_name, '')) = 'engine assembly'
     OR strpos(lower(coalesce(part_name, '')), 'transmission') > 0
),
cur AS (
  SELECT url, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC NULLS LAST) AS rn
  FROM landed_pages
)
SELECT r.line_no, r.record_key, r.url,
       CASE WHEN c.url IS NULL THEN 'not_landed' ELSE 'empty_html' END AS reason
FROM records AS r
LEFT JOIN cur AS c ON c.url = r.url AND c.rn = 1
WHERE c.url IS NULL OR coalesce(c.html, '') = ''
