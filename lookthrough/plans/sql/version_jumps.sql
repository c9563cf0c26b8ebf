-- Consecutive restatement versions that skip by more than one.
WITH stg_funds AS (
  SELECT source_file, line_no, extracted_at, fund_name, CAST(round(fund_size, 0) AS DECIMAL(18,0)) AS fund_size,
         transaction_type, transaction_index, transaction_date, transaction_amount, sector AS fund_strategy,
         CASE WHEN upper(trim(country)) = 'USA' THEN 'United States' ELSE trim(country) END AS country, trim(region) AS region
  FROM (SELECT DISTINCT * FROM fund_data)
),
stg_companies AS (
  SELECT fund_name, company_id, company_name, transaction_type, transaction_index, transaction_date, extracted_at, source_file, line_no,
         CAST(round(transaction_amount, 0) AS DECIMAL(18,0)) AS value,
         CASE WHEN trim(sector) = 'N/A' THEN NULL ELSE trim(sector) END AS sector,
         CASE WHEN trim(country) IN ('N/A', '') THEN NULL
              WHEN trim(country) = 'USA' THEN 'United States' ELSE trim(country) END AS country,
         CASE WHEN trim(region) IN ('N/A', '') THEN NULL ELSE trim(region) END AS region
  FROM (SELECT DISTINCT * FROM company_data)
)
, fv AS (
  SELECT DISTINCT fund_name, transaction_type, transaction_date, transaction_index FROM stg_funds WHERE transaction_index IS NOT NULL
), cv AS (
  SELECT DISTINCT fund_name, company_id, transaction_type, transaction_date, transaction_index FROM stg_companies WHERE transaction_index IS NOT NULL
)
SELECT 'fund_data' AS dataset, fund_name, CAST(NULL AS BIGINT) AS company_id, transaction_type, transaction_date, from_index, to_index FROM (
  SELECT *, transaction_index AS to_index,
         lag(transaction_index) OVER (PARTITION BY fund_name, transaction_type, transaction_date ORDER BY transaction_index) AS from_index FROM fv)
WHERE to_index - from_index > 1
UNION ALL
SELECT 'company_data', fund_name, company_id, transaction_type, transaction_date, from_index, to_index FROM (
  SELECT *, transaction_index AS to_index,
         lag(transaction_index) OVER (PARTITION BY fund_name, company_id, transaction_type, transaction_date ORDER BY transaction_index) AS from_index FROM cv)
WHERE to_index - from_index > 1
