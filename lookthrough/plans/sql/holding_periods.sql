-- Holding span, quarters valued and latest value per fund and company.
WITH stg_companies AS (
  SELECT fund_name, company_id, company_name, transaction_type, transaction_index, transaction_date, extracted_at, source_file, line_no,
         CAST(round(transaction_amount, 0) AS DECIMAL(18,0)) AS value,
         CASE WHEN trim(sector) = 'N/A' THEN NULL ELSE trim(sector) END AS sector,
         CASE WHEN trim(country) IN ('N/A', '') THEN NULL
              WHEN trim(country) = 'USA' THEN 'United States' ELSE trim(country) END AS country,
         CASE WHEN trim(region) IN ('N/A', '') THEN NULL ELSE trim(region) END AS region
  FROM (SELECT DISTINCT * FROM company_data)
), cur_vals AS (
  SELECT * FROM stg_companies
  WHERE transaction_type = 'Valuation' AND fund_name IS NOT NULL AND company_id IS NOT NULL AND transaction_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fund_name, company_id, transaction_type, transaction_date
                             ORDER BY transaction_index DESC NULLS LAST, extracted_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT fund_name, company_id, min(transaction_date) AS first_valuation_date, max(transaction_date) AS last_valuation_date,
       count(DISTINCT transaction_date) AS valuations, arg_max_null(value, transaction_date) AS latest_value
FROM cur_vals GROUP BY fund_name, company_id
