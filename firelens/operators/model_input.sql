-- Complete-case rows for the risk model.
SELECT latitude, longitude, brightness, frp, confidence_level, is_day, acq_date, year, month, day, hour, confidence, daynight
FROM {clean} c
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND brightness IS NOT NULL AND frp IS NOT NULL
  AND confidence_level IS NOT NULL AND is_day IS NOT NULL AND acq_date IS NOT NULL AND year IS NOT NULL
  AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL AND confidence IS NOT NULL AND daynight IS NOT NULL
