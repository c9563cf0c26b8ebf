-- Validity ranges of fund size, strategy, country and region.
WITH stg AS (
  SELECT source_file, line_no, extracted_at, fund_name, CAST(round(fund_size, 0) AS DECIMAL(18,0)) AS fund_size, sector AS fund_strategy,
         CASE WHEN upper(trim(country)) = 'USA' THEN 'United States' ELSE trim(country) END AS country, trim(region) AS region
  FROM (SELECT DISTINCT * FROM fund_data)
),
snaps AS (
  SELECT fund_name, extracted_at, fund_size, fund_strategy, country, region FROM stg WHERE fund_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fund_name, extracted_at ORDER BY source_file DESC, line_no DESC) = 1
),
starts AS (
  SELECT fund_name, fund_size, fund_strategy, country, region, extracted_at AS valid_from FROM (
    SELECT *, row_number() OVER w = 1 AS first_snap, fund_size IS NOT DISTINCT FROM lag(fund_size) OVER w AND fund_strategy IS NOT DISTINCT FROM lag(fund_strategy) OVER w AND country IS NOT DISTINCT FROM lag(country) OVER w AND region IS NOT DISTINCT FROM lag(region) OVER w AS same FROM snaps WINDOW w AS (PARTITION BY fund_name ORDER BY extracted_at))
  WHERE first_snap OR NOT same
)
SELECT fund_name, fund_size, fund_strategy, country, region, valid_from, lead(valid_from) OVER (PARTITION BY fund_name ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY fund_name ORDER BY valid_from) IS NULL AS is_current
FROM starts
