-- Company ids reported under more than one exact name.
WITH stg_companies AS (
  SELECT fund_name, company_id, company_name, transaction_type, transaction_index, transaction_date, extracted_at, source_file, line_no,
         CAST(round(transaction_amount, 0) AS DECIMAL(18,0)) AS value,
         CASE WHEN trim(sector) = 'N/A' THEN NULL ELSE trim(sector) END AS sector,
         CASE WHEN trim(country) IN ('N/A', '') THEN NULL
              WHEN trim(country) = 'USA' THEN 'United States' ELSE trim(country) END AS country,
         CASE WHEN trim(region) IN ('N/A', '') THEN NULL ELSE trim(region) END AS region
  FROM (SELECT DISTINCT * FROM company_data)
)
SELECT company_id, count(DISTINCT company_name) AS name_count, list_sort(list(DISTINCT company_name)) AS names
FROM stg_companies WHERE company_id IS NOT NULL AND company_name IS NOT NULL
GROUP BY company_id HAVING count(DISTINCT company_name) > 1
