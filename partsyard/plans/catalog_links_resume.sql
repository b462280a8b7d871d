-- Catalog links after the slices the stored resume marker says are done.
WITH opts AS (
  SELECT year, make, model, load_failed,
         list_filter(parts, lambda p: coalesce(p.slug, '') <> '') AS kept
  FROM catalog_options
  WHERE CAST(year AS INTEGER) >= 2010 AND NOT EXISTS (
    SELECT 1 FROM resume_marker AS m
    WHERE coalesce(m.year, '') <> ''
      AND (CAST(catalog_options.year AS INTEGER) < CAST(m.year AS INTEGER)
           OR (catalog_options.year = m.year AND coalesce(m.make, '') <> ''
               AND lower(catalog_options.make) <= lower(m.make)))
  )
), parts AS (
  SELECT year, make, model, len(kept) AS n, unnest(kept) AS p
  FROM opts
  WHERE NOT load_failed AND len(kept) > 0
), links AS (
  SELECT '20260301000000' AS run_timestamp, year, make, model, coalesce(p.name, '') AS part_name, p.slug AS part_slug,
         'https://parts.example.test/catalog-6/vehicle/' || make || '/' || year || '/' || model || '/' || p.slug AS url,
         CAST(n AS INTEGER) AS part_count
  FROM parts
  UNION ALL
  SELECT '20260301000000', year, make, model, '', '', '', CAST(0 AS INTEGER)
  FROM opts
  WHERE load_failed OR len(kept) = 0
)
SELECT * FROM links
