-- Found links with a URL, one per URL: the line with the smallest line_no.
SELECT line_no, year, manufacturer AS make, model_name AS model, part_name, part_slug, url, ic_description
FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY line_no) AS rn
  FROM link_rows
  WHERE lower(coalesce(link_found, '')) = 'true' AND url IS NOT NULL AND url <> ''
) AS t
WHERE rn = 1
