-- Quarter ends inside a fund's valuation span with no valuation.
WITH cur_funds AS (
  SELECT * FROM (SELECT DISTINCT * FROM fund_data)
  QUALIFY row_number() OVER (PARTITION BY fund_name, transaction_type, transaction_date
                             ORDER BY transaction_index DESC NULLS LAST, extracted_at DESC, source_file DESC, line_no DESC) = 1
)
, vals AS (
  SELECT DISTINCT fund_name, transaction_date AS d FROM cur_funds
  WHERE transaction_type = 'Valuation' AND fund_name IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount IS NOT NULL
), bounds AS (
  SELECT fund_name, min(d) AS lo, max(d) AS hi FROM vals GROUP BY fund_name
), quarters AS (
  SELECT fund_name, lo, hi,
         CAST(unnest(generate_series(CAST(date_trunc('quarter', lo) AS DATE), CAST(date_trunc('quarter', hi) AS DATE), INTERVAL 3 MONTH)) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS q
  FROM bounds
)
SELECT q.fund_name, q.q AS quarter_end_date,
       (SELECT max(v.d) FROM vals v WHERE v.fund_name = q.fund_name AND v.d < q.q) AS last_valuation_before
FROM quarters q
WHERE q.q > q.lo AND q.q < q.hi
  AND NOT EXISTS (SELECT 1 FROM vals v WHERE v.fund_name = q.fund_name AND v.d = q.q)
