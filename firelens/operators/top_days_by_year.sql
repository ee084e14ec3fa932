-- The ten busiest dates of each year.
SELECT year, CAST(rank AS INTEGER) AS rank, acq_date, detections, avg_frp FROM (
  SELECT year, acq_date, detections, avg_frp,
         row_number() OVER (PARTITION BY year ORDER BY detections DESC, acq_date) AS rank
  FROM (
    SELECT year, acq_date, count(*) AS detections, MEAN(frp, 2) AS avg_frp
    FROM {clean} c WHERE acq_date IS NOT NULL GROUP BY 1, 2
  )
) WHERE rank <= 10
