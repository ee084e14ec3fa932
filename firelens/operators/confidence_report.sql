-- Detections and means per raw confidence code with its label.
SELECT confidence,
       CASE confidence WHEN 'l' THEN 'Low' WHEN 'n' THEN 'Normal' WHEN 'h' THEN 'High' ELSE 'Unknown' END AS confidence_label,
       count(*) AS detections, MEAN(brightness, 2) AS avg_brightness, MEAN(frp, 2) AS avg_frp
FROM {clean} c GROUP BY confidence ORDER BY detections DESC, confidence NULLS FIRST
