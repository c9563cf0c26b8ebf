-- Per delivered file: distinct lines and how many break each validation rule group.
WITH lines AS (
  SELECT 'fund_data' AS dataset, source_file, extracted_at,
         fund_name IS NULL OR fund_size IS NULL OR transaction_type IS NULL OR transaction_index IS NULL
           OR transaction_date IS NULL OR transaction_amount IS NULL AS null_required,
         coalesce(transaction_type NOT IN ('Commitment', 'Call', 'Distribution', 'Valuation'), false) AS bad_type,
         transaction_date IS NULL OR transaction_date < DATE '1990-01-01' OR transaction_date > current_date + 1 AS bad_date
  FROM (SELECT DISTINCT * FROM fund_data)
  UNION ALL
  SELECT 'company_data', source_file, extracted_at,
         fund_name IS NULL OR company_id IS NULL,
         coalesce(transaction_type <> 'Valuation', false),
         transaction_date IS NULL OR transaction_date < DATE '1990-01-01' OR transaction_date > current_date + 1
  FROM (SELECT DISTINCT * FROM company_data)
)
SELECT dataset, source_file, max(extracted_at) AS extracted_at, count(*) AS rows,
       count(CASE WHEN null_required THEN 1 END) AS null_required,
       count(CASE WHEN bad_type THEN 1 END) AS bad_type,
       count(CASE WHEN bad_date THEN 1 END) AS bad_date
FROM lines GROUP BY dataset, source_file
