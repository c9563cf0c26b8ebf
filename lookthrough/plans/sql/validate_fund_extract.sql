-- Fund lines failing the extract rules, with every reason.
WITH lines AS (SELECT DISTINCT * FROM fund_data)
SELECT source_file, line_no, r AS reasons FROM (
  SELECT source_file, line_no, list_sort(list_filter([
    CASE WHEN fund_name IS NULL THEN 'null_fund_name' END, CASE WHEN fund_size IS NULL THEN 'null_fund_size' END,
    CASE WHEN transaction_type IS NULL THEN 'null_transaction_type' END, CASE WHEN transaction_index IS NULL THEN 'null_transaction_index' END,
    CASE WHEN transaction_date IS NULL THEN 'null_transaction_date' END, CASE WHEN transaction_amount IS NULL THEN 'null_transaction_amount' END,
    CASE WHEN transaction_type NOT IN ('Commitment', 'Call', 'Distribution', 'Valuation') THEN 'bad_type' END,
    CASE WHEN transaction_date IS NULL OR transaction_date < DATE '1990-01-01' OR transaction_date > current_date + 1 THEN 'bad_date' END],
    lambda x: x IS NOT NULL)) AS r FROM lines)
WHERE len(r) > 0
