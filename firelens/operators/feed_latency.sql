-- Delivery delay of feed rows per acquisition date.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(acq_date AS DATE) END AS d,
         acq_time, received_at
  FROM nrt_detections
), v AS (
  SELECT d AS acq_date,
         (epoch(received_at) - ((d - DATE '1970-01-01') * 86400 + (acq_time // 100) * 3600 + (acq_time % 100) * 60)) / 3600.0 AS delay
  FROM t WHERE d IS NOT NULL AND acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59
)
SELECT acq_date, count(*) AS rows, avg(delay) AS avg_delay_hours, max(delay) AS max_delay_hours,
       count(*) FILTER (WHERE delay > 24) AS late_rows, count(*) FILTER (WHERE delay < 0) AS early_rows
FROM v GROUP BY 1
