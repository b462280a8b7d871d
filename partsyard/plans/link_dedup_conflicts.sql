-- URLs with two or more usable lines; whether their line contents differ.
WITH usable AS (
  SELECT * FROM link_rows
  WHERE lower(coalesce(link_found, '')) = 'true' AND url IS NOT NULL AND url <> ''
), variants AS (
  SELECT url, year, manufacturer, model_name, part_name, part_slug, ic_description,
         count(*) AS n, min(line_no) AS first_line
  FROM usable
  GROUP BY ALL
)
SELECT url, CAST(sum(n) AS BIGINT) AS n_lines, min(first_line) AS kept_line_no,
       CAST(count(*) AS BIGINT) AS n_variants, count(*) > 1 AS conflicting
FROM variants
GROUP BY url
HAVING sum(n) >= 2
