-- Detections and mean FRP per derived hour and period.
SELECT hour, CASE daynight WHEN 'D' THEN 'Day' WHEN 'N' THEN 'Night' ELSE 'Unknown' END AS period,
       count(*) AS detections, MEAN(frp, 2) AS avg_frp
FROM {clean} c GROUP BY 1, 2
