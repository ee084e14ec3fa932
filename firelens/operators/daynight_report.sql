-- Detections and means per raw day/night code with its period label.
SELECT daynight,
       CASE daynight WHEN 'D' THEN 'Day' WHEN 'N' THEN 'Night' ELSE 'Unknown' END AS period,
       count(*) AS detections, MEAN(brightness, 2) AS avg_brightness, MEAN(frp, 2) AS avg_frp
FROM {clean} c GROUP BY daynight ORDER BY detections DESC, daynight NULLS FIRST
