-- Detections and means per acquisition year, NULL year first.
SELECT year, count(*) AS detections, MEAN(brightness, 2) AS avg_brightness, MEAN(frp, 2) AS avg_frp
FROM {clean} c GROUP BY year ORDER BY year NULLS FIRST
