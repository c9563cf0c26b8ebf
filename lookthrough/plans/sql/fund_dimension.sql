-- Fund dimension: one row per attribute variant, commitments over all versions.
WITH stg AS (
  SELECT fund_name, CAST(round(fund_size, 0) AS DECIMAL(18,0)) AS fund_size, transaction_type,
         transaction_date, transaction_amount, sector AS fund_strategy,
         CASE WHEN upper(trim(country)) = 'USA' THEN 'United States' ELSE trim(country) END AS country,
         trim(region) AS region
  FROM (SELECT DISTINCT * FROM fund_data) WHERE fund_name IS NOT NULL
), stats AS (
  SELECT fund_name,
         CAST(sum(CASE WHEN transaction_type = 'Commitment' THEN transaction_amount END) AS DECIMAL(18,2)) AS commitment_amount,
         min(transaction_date) AS first_transaction_date, max(transaction_date) AS latest_transaction_date
  FROM stg GROUP BY fund_name
), variants AS (
  SELECT DISTINCT fund_name, fund_size, fund_strategy, country, region FROM stg
)
SELECT md5(coalesce(CAST(v.fund_name AS VARCHAR), '\N')) AS fund_key,
       v.fund_name, v.fund_size, v.fund_strategy, v.country, v.region, s.commitment_amount,
       CASE WHEN v.fund_size <> 0 THEN CAST(s.commitment_amount AS DOUBLE) / CAST(v.fund_size AS DOUBLE) END AS ownership_pct,
       s.first_transaction_date, s.latest_transaction_date
FROM variants v JOIN stats s ON v.fund_name = s.fund_name
