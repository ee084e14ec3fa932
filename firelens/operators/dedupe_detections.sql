-- One row per distinct raw row with its number of copies.
SELECT latitude, longitude, brightness, scan, track, acq_date, acq_time, satellite, instrument,
       confidence, version, bright_t31, frp, daynight, "type", count(*) AS copies
FROM detections
GROUP BY ALL
