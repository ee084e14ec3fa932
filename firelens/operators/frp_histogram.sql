-- Detections and day share per doubling bin of FRP.
SELECT bin, CASE WHEN bin = 0 THEN 0.0 ELSE pow(2.0, bin - 1) END AS lower, pow(2.0, bin) AS upper,
       count(*) AS detections, sum(coalesce(is_day, 0)) / count(*) AS day_share
FROM (
  SELECT is_day, CAST(CASE WHEN frp < 1 THEN 0
              WHEN pow(2.0, g - 1) > frp THEN g - 1
              WHEN pow(2.0, g) <= frp THEN g + 1 ELSE g END AS INTEGER) AS bin
  FROM (SELECT frp, is_day, CASE WHEN frp >= 1 THEN CAST(floor(log2(frp)) AS INTEGER) + 1 END AS g FROM {clean} c)
) GROUP BY bin
