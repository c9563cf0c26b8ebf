-- Commitments and calls to date per fund, unfunded commitment and drawdown.
WITH cur_funds AS (
  SELECT * FROM (SELECT DISTINCT * FROM fund_data)
  QUALIFY row_number() OVER (PARTITION BY fund_name, transaction_type, transaction_date
                             ORDER BY transaction_index DESC NULLS LAST, extracted_at DESC, source_file DESC, line_no DESC) = 1
),
daily AS (
  SELECT fund_name, transaction_date AS report_date,
         sum(CASE WHEN transaction_type = 'Commitment' THEN coalesce(transaction_amount, 0) ELSE 0 END) AS committed,
         sum(CASE WHEN transaction_type = 'Call' THEN coalesce(transaction_amount, 0) ELSE 0 END) AS called
  FROM cur_funds
  WHERE fund_name IS NOT NULL AND transaction_date IS NOT NULL AND transaction_type IN ('Commitment', 'Call')
  GROUP BY fund_name, transaction_date
),
running AS (
  SELECT fund_name, report_date,
         CAST(sum(committed) OVER w AS DECIMAL(28,2)) AS commitments_to_date,
         CAST(sum(called) OVER w AS DECIMAL(28,2)) AS calls_to_date
  FROM daily WINDOW w AS (PARTITION BY fund_name ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT fund_name, report_date, commitments_to_date, calls_to_date,
       CAST(commitments_to_date - calls_to_date AS DECIMAL(28,2)) AS unfunded_commitment,
       CASE WHEN commitments_to_date <> 0 THEN CAST(calls_to_date AS DOUBLE) / CAST(commitments_to_date AS DOUBLE) END AS drawdown_pct
FROM running
