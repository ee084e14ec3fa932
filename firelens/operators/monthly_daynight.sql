-- Monthly detections split by day, night and unknown period.
SELECT year, month, CASE daynight WHEN 'D' THEN 'Day' WHEN 'N' THEN 'Night' ELSE 'Unknown' END AS period,
       count(*) AS detections, MEAN(brightness, 2) AS avg_brightness, MEAN(frp, 2) AS avg_frp
FROM {clean} c GROUP BY 1, 2, 3
