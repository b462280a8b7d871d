-- Marker to store after the resumed walk's slices: the last processed (year, make), else the stored one.
WITH processed AS (
  SELECT year, make FROM catalog_options
  WHERE CAST(year AS INTEGER) >= 2010 AND NOT EXISTS (
    SELECT 1 FROM resume_marker AS m
    WHERE coalesce(m.year, '') <> ''
      AND (CAST(catalog_options.year AS INTEGER) < CAST(m.year AS INTEGER)
           OR (catalog_options.year = m.year AND coalesce(m.make, '') <> ''
               AND lower(catalog_options.make) <= lower(m.make)))
  )
), last AS (
  SELECT year, make FROM processed
  ORDER BY CAST(year AS INTEGER) DESC, lower(make) DESC, make DESC
  LIMIT 1
)
SELECT year, make FROM last
UNION ALL
SELECT year, make FROM resume_marker WHERE NOT EXISTS (SELECT 1 FROM last)
