-- Detections and FRP per grid cell and month.
SELECT round(latitude, 1) AS cell_lat, round(longitude, 1) AS cell_lon, year, month, count(*) AS detections,
       MEAN(frp, 2) AS avg_frp, max(frp) AS max_frp
FROM {clean} c WHERE acq_date IS NOT NULL GROUP BY 1, 2, 3, 4
