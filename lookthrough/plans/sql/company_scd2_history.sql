-- Validity ranges of company name, sector, country and region.
WITH stg AS (
  SELECT source_file, line_no, extracted_at, company_id, company_name,
         CASE WHEN trim(sector) = 'N/A' THEN NULL ELSE trim(sector) END AS sector,
         CASE WHEN trim(country) IN ('N/A', '') THEN NULL
              WHEN trim(country) = 'USA' THEN 'United States' ELSE trim(country) END AS country,
         CASE WHEN trim(region) IN ('N/A', '') THEN NULL ELSE trim(region) END AS region
  FROM (SELECT DISTINCT * FROM company_data)
),
snaps AS (
  SELECT company_id, extracted_at, company_name, sector, country, region FROM stg WHERE company_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_id, extracted_at ORDER BY source_file DESC, line_no DESC) = 1
),
starts AS (
  SELECT company_id, company_name, sector, country, region, extracted_at AS valid_from FROM (
    SELECT *, row_number() OVER w = 1 AS first_snap, company_name IS NOT DISTINCT FROM lag(company_name) OVER w AND sector IS NOT DISTINCT FROM lag(sector) OVER w AND country IS NOT DISTINCT FROM lag(country) OVER w AND region IS NOT DISTINCT FROM lag(region) OVER w AS same FROM snaps WINDOW w AS (PARTITION BY company_id ORDER BY extracted_at))
  WHERE first_snap OR NOT same
)
SELECT company_id, company_name, sector, country, region, valid_from, lead(valid_from) OVER (PARTITION BY company_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY company_id ORDER BY valid_from) IS NULL AS is_current
FROM starts
