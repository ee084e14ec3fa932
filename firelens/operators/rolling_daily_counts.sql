-- Gap-free daily counts with a trailing seven-day total.
WITH per_day AS (SELECT acq_date, count(*) AS n FROM {clean} c WHERE acq_date IS NOT NULL GROUP BY 1),
cal AS (
  SELECT CAST(d AS DATE) AS acq_date FROM (SELECT min(acq_date) AS lo, max(acq_date) AS hi FROM per_day) s,
  generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE s.lo IS NOT NULL
)
SELECT acq_date, detections,
       sum(detections) OVER (ORDER BY acq_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS trailing_7d
FROM (SELECT cal.acq_date, coalesce(per_day.n, 0) AS detections FROM cal LEFT JOIN per_day USING (acq_date))
