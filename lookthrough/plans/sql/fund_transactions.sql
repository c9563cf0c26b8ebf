-- Fund transaction fact: all versions, current one flagged, measures split by type.
WITH lines AS (SELECT DISTINCT * FROM fund_data)
SELECT source_file, line_no,
       md5(concat_ws('|', coalesce(CAST(fund_name AS VARCHAR), '\N'), coalesce(CAST(transaction_type AS VARCHAR), '\N'),
                     coalesce(CAST(transaction_date AS VARCHAR), '\N'), coalesce(CAST(transaction_index AS VARCHAR), '\N'))) AS fund_transaction_key,
       md5(coalesce(CAST(fund_name AS VARCHAR), '\N')) AS fund_key,
       fund_name,
       CAST(year(transaction_date) * 10000 + month(transaction_date) * 100 + day(transaction_date) AS INTEGER) AS transaction_date_key,
       transaction_date, transaction_type, transaction_index,
       row_number() OVER (PARTITION BY fund_name, transaction_type, transaction_date
                          ORDER BY transaction_index DESC NULLS LAST, extracted_at DESC, source_file DESC, line_no DESC) = 1 AS is_latest_restatement,
       transaction_amount,
       CASE WHEN transaction_type = 'Commitment' THEN transaction_amount END AS commitment_amount,
       CASE WHEN transaction_type = 'Call' THEN transaction_amount END AS call_amount,
       CASE WHEN transaction_type = 'Distribution' THEN transaction_amount END AS distribution_amount,
       CASE WHEN transaction_type = 'Valuation' THEN transaction_amount END AS reported_nav
FROM lines
