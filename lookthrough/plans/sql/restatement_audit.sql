-- Every superseded version next to the current version of its key.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY fund_name, transaction_type, transaction_date
                               ORDER BY transaction_index DESC NULLS LAST, extracted_at DESC, source_file DESC, line_no DESC) AS rn
  FROM (SELECT DISTINCT * FROM fund_data)
),
c AS (
  SELECT *, CAST(round(transaction_amount, 0) AS DECIMAL(18,0)) AS value,
         row_number() OVER (PARTITION BY fund_name, company_id, transaction_type, transaction_date
                            ORDER BY transaction_index DESC NULLS LAST, extracted_at DESC, source_file DESC, line_no DESC) AS rn
  FROM (SELECT DISTINCT * FROM company_data)
)
SELECT 'fund_data' AS dataset, o.source_file, o.line_no, o.fund_name, CAST(NULL AS BIGINT) AS company_id, o.transaction_type,
       o.transaction_date, o.transaction_index, o.transaction_amount, k.transaction_index AS current_index,
       k.transaction_amount AS current_amount, CAST(k.transaction_amount - o.transaction_amount AS DECIMAL(18,2)) AS delta
FROM f o JOIN f k ON k.rn = 1 AND o.fund_name IS NOT DISTINCT FROM k.fund_name AND o.transaction_type IS NOT DISTINCT FROM k.transaction_type
                  AND o.transaction_date IS NOT DISTINCT FROM k.transaction_date
WHERE o.rn > 1
UNION ALL
SELECT 'company_data', o.source_file, o.line_no, o.fund_name, o.company_id, o.transaction_type, o.transaction_date, o.transaction_index,
       CAST(o.value AS DECIMAL(18,2)), k.transaction_index, CAST(k.value AS DECIMAL(18,2)), CAST(k.value - o.value AS DECIMAL(18,2))
FROM c o JOIN c k ON k.rn = 1 AND o.fund_name IS NOT DISTINCT FROM k.fund_name AND o.company_id IS NOT DISTINCT FROM k.company_id
                  AND o.transaction_type IS NOT DISTINCT FROM k.transaction_type AND o.transaction_date IS NOT DISTINCT FROM k.transaction_date
WHERE o.rn > 1
