-- Calls, distributions and net cashflow per fund and quarter, current versions.
WITH cur_funds AS (
  SELECT * FROM (SELECT DISTINCT * FROM fund_data)
  QUALIFY row_number() OVER (PARTITION BY fund_name, transaction_type, transaction_date
                             ORDER BY transaction_index DESC NULLS LAST, extracted_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT fund_name, CAST(date_trunc('quarter', transaction_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end_date,
       CAST(coalesce(sum(CASE WHEN transaction_type = 'Call' THEN transaction_amount END), 0) AS DECIMAL(28,2)) AS calls,
       CAST(coalesce(sum(CASE WHEN transaction_type = 'Distribution' THEN transaction_amount END), 0) AS DECIMAL(28,2)) AS distributions,
       CAST(coalesce(sum(CASE WHEN transaction_type = 'Call' THEN transaction_amount END), 0)
            + coalesce(sum(CASE WHEN transaction_type = 'Distribution' THEN transaction_amount END), 0) AS DECIMAL(28,2)) AS net_cashflow
FROM cur_funds
WHERE fund_name IS NOT NULL AND transaction_date IS NOT NULL AND transaction_type IN ('Call', 'Distribution')
GROUP BY 1, 2
