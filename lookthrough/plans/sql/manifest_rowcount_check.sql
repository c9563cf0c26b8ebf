-- Files whose loaded line count differs from the manifest or that lack one.
WITH declared AS (SELECT DISTINCT source_file, dataset, row_count FROM extract_manifest),
 loaded AS (
  SELECT source_file, dataset, count(DISTINCT line_no) AS n FROM (
    SELECT source_file, line_no, 'fund_data' AS dataset FROM fund_data
    UNION ALL SELECT source_file, line_no, 'company_data' FROM company_data) GROUP BY source_file, dataset
)
SELECT * FROM (
  SELECT coalesce(d.source_file, l.source_file) AS source_file, coalesce(d.dataset, l.dataset) AS dataset,
         d.row_count AS declared_rows, CAST(coalesce(l.n, 0) AS BIGINT) AS loaded_rows,
         CASE WHEN d.row_count IS NULL THEN 'no_manifest' WHEN coalesce(l.n, 0) < d.row_count THEN 'short'
              WHEN coalesce(l.n, 0) > d.row_count THEN 'long' END AS status
  FROM declared d FULL OUTER JOIN loaded l ON d.source_file = l.source_file AND d.dataset = l.dataset)
WHERE status IS NOT NULL
