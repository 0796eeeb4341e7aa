-- min(c0) and max(c1) over valid lines, and valid / rejected line counts.
WITH typed AS (
  SELECT line_no, line, f, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS c0,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS c1,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS c2,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS c3,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS c4,
         CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS c5
  FROM (SELECT line_no, line, string_split(line, ',') AS f FROM grid_csv_lines)
), classed AS (
  SELECT *, CASE WHEN line = 'c0,c1,c2,c3,c4,c5' THEN 'header'
                 WHEN n = 6 AND c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL
                      AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL THEN 'valid'
                 ELSE 'rejected' END AS kind
  FROM typed
)
SELECT min(c0) FILTER (WHERE kind = 'valid') AS min_c0, max(c1) FILTER (WHERE kind = 'valid') AS max_c1,
       count(*) FILTER (WHERE kind = 'valid') AS valid_rows,
       count(*) FILTER (WHERE kind = 'rejected') AS rejected_rows
FROM classed
