-- Model-input rows with z-scores of the six features (0 where the deviation is 0 or undefined).
WITH m AS (
  SELECT latitude, longitude, brightness, frp, confidence_level, is_day, acq_date, year, month, day, hour, confidence, daynight
  FROM {clean} c
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND brightness IS NOT NULL AND frp IS NOT NULL
    AND is_day IS NOT NULL AND acq_date IS NOT NULL AND hour IS NOT NULL AND confidence IS NOT NULL AND daynight IS NOT NULL
), s AS (
  SELECT avg(latitude) a1, stddev_samp(latitude) s1, avg(longitude) a2, stddev_samp(longitude) s2,
         avg(brightness) a3, stddev_samp(brightness) s3, avg(frp) a4, stddev_samp(frp) s4,
         avg(confidence_level) a5, stddev_samp(confidence_level) s5, avg(is_day) a6, stddev_samp(is_day) s6 FROM m
)
SELECT m.*,
  CASE WHEN coalesce(s1, 0) = 0 THEN 0.0 ELSE (latitude - a1) / s1 END AS z_latitude,
  CASE WHEN coalesce(s2, 0) = 0 THEN 0.0 ELSE (longitude - a2) / s2 END AS z_longitude,
  CASE WHEN coalesce(s3, 0) = 0 THEN 0.0 ELSE (brightness - a3) / s3 END AS z_brightness,
  CASE WHEN coalesce(s4, 0) = 0 THEN 0.0 ELSE (frp - a4) / s4 END AS z_frp,
  CASE WHEN coalesce(s5, 0) = 0 THEN 0.0 ELSE (confidence_level - a5) / s5 END AS z_confidence_level,
  CASE WHEN coalesce(s6, 0) = 0 THEN 0.0 ELSE (is_day - a6) / s6 END AS z_is_day
FROM m, s
