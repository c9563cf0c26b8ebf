-- Fund rows breaking sign conventions or with a zero fund size.
WITH stg_funds AS (
  SELECT source_file, line_no, extracted_at, fund_name, CAST(round(fund_size, 0) AS DECIMAL(18,0)) AS fund_size,
         transaction_type, transaction_index, transaction_date, transaction_amount, sector AS fund_strategy,
         CASE WHEN upper(trim(country)) = 'USA' THEN 'United States' ELSE trim(country) END AS country, trim(region) AS region
  FROM (SELECT DISTINCT * FROM fund_data)
)
SELECT source_file, line_no, 'distribution_not_negative' AS rule FROM stg_funds WHERE transaction_type = 'Distribution' AND transaction_amount >= 0
UNION ALL SELECT source_file, line_no, 'call_not_positive' FROM stg_funds WHERE transaction_type = 'Call' AND transaction_amount <= 0
UNION ALL SELECT source_file, line_no, 'commitment_not_positive' FROM stg_funds WHERE transaction_type = 'Commitment' AND transaction_amount <= 0
UNION ALL SELECT source_file, line_no, 'zero_fund_size' FROM stg_funds WHERE fund_size = 0
