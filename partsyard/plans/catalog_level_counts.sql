-- Listed options per dropdown level, plus real links of years 2010 and later.
WITH opts AS (
  SELECT year, make, model, load_failed,
         list_filter(parts, lambda p: coalesce(p.slug, '') <> '') AS kept
  FROM catalog_options
  WHERE CAST(year AS INTEGER) >= 2010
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
SELECT 'year' AS level, '' AS parent, CAST(count(DISTINCT year) AS BIGINT) AS n FROM catalog_options
UNION ALL
SELECT 'make', year, CAST(count(DISTINCT make) AS BIGINT) FROM catalog_options GROUP BY year
UNION ALL
SELECT 'model', year || '|' || make, CAST(count(*) AS BIGINT) FROM catalog_options GROUP BY year, make
UNION ALL
SELECT 'link', '', CAST(count(*) FILTER (WHERE url <> '') AS BIGINT) FROM links
