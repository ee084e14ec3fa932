-- Share of clean detections per period.
SELECT period, detections, detections / sum(detections) OVER () AS share FROM (
  SELECT CASE daynight WHEN 'D' THEN 'Day' WHEN 'N' THEN 'Night' ELSE 'Unknown' END AS period, count(*) AS detections
  FROM {clean} c GROUP BY 1
)
