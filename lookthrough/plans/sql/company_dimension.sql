-- Company dimension: one row per attribute variant, funds that ever held it.
WITH stg AS (
  SELECT fund_name, company_id, company_name, transaction_date,
         CASE WHEN trim(sector) = 'N/A' THEN NULL ELSE trim(sector) END AS sector,
         CASE WHEN trim(country) IN ('N/A', '') THEN NULL
              WHEN trim(country) = 'USA' THEN 'United States' ELSE trim(country) END AS country,
         CASE WHEN trim(region) IN ('N/A', '') THEN NULL ELSE trim(region) END AS region
  FROM (SELECT DISTINCT * FROM company_data) WHERE company_id IS NOT NULL
), stats AS (
  SELECT company_id, count(DISTINCT fund_name) AS holding_fund_count,
         min(transaction_date) AS first_transaction_date, max(transaction_date) AS latest_transaction_date
  FROM stg GROUP BY company_id
), variants AS (
  SELECT DISTINCT company_id, company_name, sector, country, region FROM stg
)
SELECT md5(coalesce(CAST(v.company_id AS VARCHAR), '\N')) AS company_key,
       v.company_id, v.company_name, v.sector, v.country, v.region,
       coalesce(v.company_name = 'Other Assets', false) AS is_other_assets,
       s.holding_fund_count, s.first_transaction_date, s.latest_transaction_date
FROM variants v JOIN stats s ON v.company_id = s.company_id
