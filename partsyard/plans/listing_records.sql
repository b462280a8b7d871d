-- Selected records: engine assemblies and anything transmission, with their record key.
WITH targets AS (
  SELECT line_no, year, manufacturer AS make, model_name AS model, part_name, part_slug, url, ic_description
  FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY line_no) AS rn
    FROM link_rows
    WHERE lower(coalesce(link_found, '')) = 'true' AND url IS NOT NULL AND url <> ''
  ) AS t
  WHERE rn = 1
)
SELECT line_no,
       regexp_replace(coalesce(make, 'None') || '_' || coalesce(year, 'None') || '_' || coalesce(model, 'None')
                      || '_' || coalesce(part_slug, 'None'), '[^A-Za-z0-9_]', '_', 'g') AS record_key,
       year, make, model, part_name, part_slug, url, ic_description
FROM targets
WHERE lower(coalesce(part_name, '')) = 'engine assembly'
   OR strpos(lower(coalesce(part_name, '')), 'transmission') > 0
