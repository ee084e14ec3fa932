-- Clean detections: valid rows of the raw archive with parsed date and derived columns.
SELECT
  latitude, longitude, brightness, scan, track,
  CASE WHEN regexp_full_match(acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(acq_date AS DATE) END AS acq_date,
  acq_time, satellite, instrument, confidence, version, bright_t31, frp, daynight, "type",
  lpad(CAST(acq_time AS VARCHAR), 4, '0') AS acq_hhmm,
  year(CASE WHEN regexp_full_match(acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(acq_date AS DATE) END) AS year,
  month(CASE WHEN regexp_full_match(acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(acq_date AS DATE) END) AS month,
  day(CASE WHEN regexp_full_match(acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(acq_date AS DATE) END) AS day,
  TRY_CAST(substr(lpad(CAST(acq_time AS VARCHAR), 4, '0'), 1, 2) AS INTEGER) AS hour,
  CASE confidence WHEN 'l' THEN 1 WHEN 'n' THEN 2 WHEN 'h' THEN 3 ELSE 0 END AS confidence_level,
  CASE daynight WHEN 'D' THEN 1 WHEN 'N' THEN 0 END AS is_day
FROM detections
WHERE isfinite(latitude) AND isfinite(longitude) AND isfinite(brightness) AND isfinite(frp)
  AND latitude BETWEEN 14 AND 33 AND longitude BETWEEN -119 AND -86 AND frp >= 0
