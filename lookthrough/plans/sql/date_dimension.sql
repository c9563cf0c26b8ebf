-- Calendar from 1 January of the earliest transaction year to 31 December of the latest.
WITH dates AS (
  SELECT transaction_date FROM fund_data UNION ALL SELECT transaction_date FROM company_data
), bounds AS (
  SELECT make_date(year(min(transaction_date)), 1, 1) AS lo, make_date(year(max(transaction_date)), 12, 31) AS hi FROM dates
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds
)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       d AS calendar_date, CAST(year(d) AS INTEGER) AS calendar_year, CAST(quarter(d) AS INTEGER) AS calendar_quarter,
       CAST(month(d) AS INTEGER) AS calendar_month, CAST(day(d) AS INTEGER) AS day_of_month,
       strftime(d, '%b') AS month_name, strftime(d, '%a') AS day_name,
       strftime(d, '%Y-%m') AS calendar_month_label,
       CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR) AS calendar_quarter_label,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date,
       last_day(d) AS month_end_date,
       CAST(date_trunc('quarter', d) AS DATE) AS quarter_start_date,
       CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end_date,
       CAST(date_trunc('year', d) AS DATE) AS year_start_date,
       make_date(year(d), 12, 31) AS year_end_date,
       d = last_day(d) AS is_month_end,
       d = CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS is_quarter_end,
       d = make_date(year(d), 12, 31) AS is_year_end,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM days
