-- Staged rows dated NULL, before 1990 or after tomorrow.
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
SELECT 'fund_data' AS dataset, source_file, line_no, transaction_date FROM stg_funds
WHERE transaction_date IS NULL OR transaction_date < DATE '1990-01-01' OR transaction_date > current_date + 1
UNION ALL
SELECT 'company_data', source_file, line_no, transaction_date FROM stg_companies
WHERE transaction_date IS NULL OR transaction_date < DATE '1990-01-01' OR transaction_date > current_date + 1
