-- Detections and means per year and month, NULL first.
SELECT year, month, count(*) AS detections, MEAN(brightness, 2) AS avg_brightness, MEAN(frp, 2) AS avg_frp
FROM {clean} c GROUP BY year, month ORDER BY year NULLS FIRST, month NULLS FIRST
