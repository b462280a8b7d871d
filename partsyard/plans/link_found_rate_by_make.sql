-- Per make of the link table: lines, flagged, flagged with URL, targets and selected records.
WITH targets AS (
  SELECT manufacturer AS make, part_name
  FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY line_no) AS rn
    FROM link_rows
    WHERE lower(coalesce(link_found, '')) = 'true' AND url IS NOT NULL AND url <> ''
  ) AS t
  WHERE rn = 1
), per_target AS (
  SELECT make, count(*) AS targets,
         count(*) FILTER (WHERE lower(coalesce(part_name, '')) = 'engine assembly'
                             OR strpos(lower(coalesce(part_name, '')), 'transmission') > 0) AS selected
  FROM targets GROUP BY make
), per_make AS (
  SELECT manufacturer, count(*) AS lines,
         count(*) FILTER (WHERE lower(coalesce(link_found, '')) = 'true') AS flagged,
         count(*) FILTER (WHERE lower(coalesce(link_found, '')) = 'true' AND url IS NOT NULL AND url <> '') AS with_url
  FROM link_rows GROUP BY manufacturer
)
SELECT m.manufacturer, CAST(m.lines AS BIGINT) AS lines, CAST(m.flagged AS BIGINT) AS flagged,
       CAST(m.with_url AS BIGINT) AS with_url,
       CAST(coalesce(t.targets, 0) AS BIGINT) AS targets, CAST(coalesce(t.selected, 0) AS BIGINT) AS selected
FROM per_make AS m LEFT JOIN per_target AS t ON m.manufacturer IS NOT DISTINCT FROM t.make
