-- The 30 grid cells (0.1 degree, centred) with most clean detections.
SELECT round(latitude, 1) AS cell_lat, round(longitude, 1) AS cell_lon,
       count(*) AS detections, MEAN(brightness, 2) AS avg_brightness, MEAN(frp, 2) AS avg_frp,
       round(max(frp), 2) AS max_frp
FROM {clean} c
GROUP BY 1, 2
ORDER BY detections DESC, cell_lat, cell_lon
LIMIT 30
