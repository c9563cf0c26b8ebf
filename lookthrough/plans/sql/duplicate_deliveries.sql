-- Files in which some line was delivered more than once.
WITH per_line AS (
  SELECT dataset, source_file, line_no, count(*) AS n FROM (
    SELECT 'fund_data' AS dataset, source_file, line_no FROM fund_data
    UNION ALL SELECT 'company_data', source_file, line_no FROM company_data) GROUP BY ALL
)
SELECT dataset, source_file, count(*) AS lines, CAST(sum(n) AS BIGINT) AS rows, max(n) AS copies
FROM per_line GROUP BY dataset, source_file HAVING max(n) > 1
