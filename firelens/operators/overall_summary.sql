-- One-row overview of the clean detections.
SELECT count(*) AS detections, min(acq_date) AS first_date, max(acq_date) AS last_date,
       MEAN(brightness, 2) AS avg_brightness, MEAN(frp, 2) AS avg_frp, round(max(frp), 2) AS max_frp
FROM {clean} c
