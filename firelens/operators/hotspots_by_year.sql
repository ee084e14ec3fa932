-- The ten busiest grid cells of each year.
SELECT year, CAST(rank AS INTEGER) AS rank, cell_lat, cell_lon, detections, avg_frp, max_frp FROM (
  SELECT year, cell_lat, cell_lon, detections, avg_frp, max_frp,
         row_number() OVER (PARTITION BY year ORDER BY detections DESC, cell_lat, cell_lon) AS rank
  FROM (
    SELECT year, round(latitude, 1) AS cell_lat, round(longitude, 1) AS cell_lon, count(*) AS detections,
           MEAN(frp, 2) AS avg_frp, max(frp) AS max_frp
    FROM {clean} c WHERE acq_date IS NOT NULL GROUP BY 1, 2, 3
  )
) WHERE rank <= 10
