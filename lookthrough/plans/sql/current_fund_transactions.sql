-- Winning restatement of each fund, type and date; staged columns.
WITH stg AS (
  SELECT source_file, line_no, extracted_at, fund_name, CAST(round(fund_size, 0) AS DECIMAL(18,0)) AS fund_size,
         transaction_type, transaction_index, transaction_date,
         CAST(year(transaction_date) * 10000 + month(transaction_date) * 100 + day(transaction_date) AS INTEGER) AS transaction_date_key,
         transaction_amount, sector AS fund_strategy,
         CASE WHEN upper(trim(country)) = 'USA' THEN 'United States' ELSE trim(country) END AS country,
         trim(region) AS region
  FROM (SELECT DISTINCT * FROM fund_data)
)
SELECT * FROM stg
QUALIFY row_number() OVER (PARTITION BY fund_name, transaction_type, transaction_date
                           ORDER BY transaction_index DESC NULLS LAST, extracted_at DESC, source_file DESC, line_no DESC) = 1
