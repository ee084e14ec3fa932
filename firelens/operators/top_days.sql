-- The ten busiest acquisition dates; a NULL date competes as one group.
SELECT acq_date, count(*) AS detections, MEAN(brightness, 2) AS avg_brightness, MEAN(frp, 2) AS avg_frp
FROM {clean} c GROUP BY acq_date ORDER BY detections DESC, acq_date NULLS FIRST LIMIT 10
