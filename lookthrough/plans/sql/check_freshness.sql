-- Age of the newest extract per feed and dataset at the current time; overdue after 120 days.
WITH latest AS (SELECT feed, dataset, max(extracted_at) AS latest_extracted_at FROM extract_manifest GROUP BY feed, dataset)
SELECT feed, dataset, latest_extracted_at,
       CAST(floor((epoch_us(now()) - epoch_us(latest_extracted_at)) / 86400000000) AS INTEGER) AS age_days,
       epoch_us(now()) - epoch_us(latest_extracted_at) > CAST(120 AS BIGINT) * 86400000000 AS is_stale
FROM latest
