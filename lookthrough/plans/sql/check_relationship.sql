-- Company valuation fund names that the fund extract does not know.
WITH stg_companies AS (
  SELECT fund_name, company_id, company_name, transaction_type, transaction_index, transaction_date, extracted_at, source_file, line_no,
         CAST(round(transaction_amount, 0) AS DECIMAL(18,0)) AS value,
         CASE WHEN trim(sector) = 'N/A' THEN NULL ELSE trim(sector) END AS sector,
         CASE WHEN trim(country) IN ('N/A', '') THEN NULL
              WHEN trim(country) = 'USA' THEN 'United States' ELSE trim(country) END AS country,
         CASE WHEN trim(region) IN ('N/A', '') THEN NULL ELSE trim(region) END AS region
  FROM (SELECT DISTINCT * FROM company_data)
)
SELECT fund_name, count(*) AS rows FROM stg_companies c
WHERE fund_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fund_data f WHERE f.fund_name = c.fund_name)
GROUP BY fund_name
