-- Real links, placeholders and listed models per year (years 2010 and later).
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
, per_year AS (
  SELECT year, count(*) FILTER (WHERE url <> '') AS links, count(*) FILTER (WHERE url = '') AS placeholders
  FROM links GROUP BY year
), models AS (
  SELECT year, count(*) AS models FROM opts GROUP BY year
)
SELECT p.year, CAST(p.links AS BIGINT) AS links, CAST(p.placeholders AS BIGINT) AS placeholders,
       CAST(m.models AS BIGINT) AS models
FROM per_year AS p JOIN models AS m USING (year)
