-- Winning restatement of each fund, company, type and date; staged columns.
WITH stg AS (
  SELECT source_file, line_no, extracted_at, fund_name, company_id, company_name,
         transaction_type, transaction_index, transaction_date,
         CAST(year(transaction_date) * 10000 + month(transaction_date) * 100 + day(transaction_date) AS INTEGER) AS transaction_date_key,
         CAST(round(transaction_amount, 0) AS DECIMAL(18,0)) AS transaction_amount,
         CASE WHEN trim(sector) = 'N/A' THEN NULL ELSE trim(sector) END AS sector,
         CASE WHEN trim(country) IN ('N/A', '') THEN NULL
              WHEN trim(country) = 'USA' THEN 'United States' ELSE trim(country) END AS country,
         CASE WHEN trim(region) IN ('N/A', '') THEN NULL ELSE trim(region) END AS region
  FROM (SELECT DISTINCT * FROM company_data)
)
SELECT * FROM stg
QUALIFY row_number() OVER (PARTITION BY fund_name, company_id, transaction_type, transaction_date
                           ORDER BY transaction_index DESC NULLS LAST, extracted_at DESC, source_file DESC, line_no DESC) = 1
