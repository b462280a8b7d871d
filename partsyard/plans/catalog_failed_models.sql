-- Models whose part list failed to load or had no usable part.
SELECT year, make, model,
       CASE WHEN bool_or(load_failed) THEN 'failed' ELSE 'no_parts' END AS reason,
       CAST(count(*) AS BIGINT) AS n_rows
FROM catalog_options
WHERE load_failed OR len(list_filter(parts, lambda p: coalesce(p.slug, '') <> '')) = 0
GROUP BY year, make, model
