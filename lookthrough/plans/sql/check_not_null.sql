-- Staged rows with a NULL required column, one row per row and column.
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
SELECT 'fund_data' AS dataset, source_file, line_no, c AS column_name
FROM (SELECT source_file, line_no, unnest(list_filter([
        CASE WHEN fund_name IS NULL THEN 'fund_name' END, CASE WHEN fund_size IS NULL THEN 'fund_size' END,
        CASE WHEN transaction_type IS NULL THEN 'transaction_type' END, CASE WHEN transaction_index IS NULL THEN 'transaction_index' END,
        CASE WHEN transaction_date IS NULL THEN 'transaction_date' END, CASE WHEN transaction_amount IS NULL THEN 'transaction_amount' END],
        lambda x: x IS NOT NULL)) AS c FROM stg_funds)
UNION ALL
SELECT 'company_data', source_file, line_no, c
FROM (SELECT source_file, line_no, unnest(list_filter([
        CASE WHEN fund_name IS NULL THEN 'fund_name' END, CASE WHEN company_id IS NULL THEN 'company_id' END], lambda x: x IS NOT NULL)) AS c
      FROM stg_companies)
