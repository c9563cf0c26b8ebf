-- Values outside the closed lists of transaction types and fund strategies.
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
, dim_fund AS (
  SELECT DISTINCT fund_name, fund_size, fund_strategy, country, region FROM stg_funds WHERE fund_name IS NOT NULL
)
SELECT 'fund_transactions' AS model, 'transaction_type' AS column_name, transaction_type AS value, count(*) AS occurrences
FROM stg_funds WHERE transaction_type NOT IN ('Commitment', 'Call', 'Distribution', 'Valuation') GROUP BY transaction_type
UNION ALL
SELECT 'company_valuations', 'transaction_type', transaction_type, count(*)
FROM stg_companies WHERE transaction_type <> 'Valuation' GROUP BY transaction_type
UNION ALL
SELECT 'fund_dimension', 'fund_strategy', fund_strategy, count(*)
FROM dim_fund WHERE fund_strategy NOT IN ('Private Equity', 'Venture Capital') GROUP BY fund_strategy
