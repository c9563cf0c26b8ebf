-- Arrival lag of transactions and restatements per dataset and feed, threshold 90 days.
WITH lines AS (
  SELECT 'fund_data' AS dataset, source_file, extracted_at, transaction_date, transaction_index FROM (SELECT DISTINCT * FROM fund_data)
  UNION ALL
  SELECT 'company_data', source_file, extracted_at, transaction_date, transaction_index FROM (SELECT DISTINCT * FROM company_data)
)
SELECT dataset, split_part(source_file, '/', 2) AS feed, transaction_index > 1 AS is_restatement, count(*) AS rows,
       CAST(max(CAST(timezone('UTC', extracted_at) AS DATE) - transaction_date) AS INTEGER) AS max_lag_days,
       count(CASE WHEN CAST(timezone('UTC', extracted_at) AS DATE) - transaction_date > 90 THEN 1 END) AS late_rows
FROM lines WHERE transaction_date IS NOT NULL AND transaction_index IS NOT NULL
GROUP BY ALL
