-- Raw rows removed by cleaning with the first rule they fail.
SELECT latitude, longitude, brightness, scan, track, acq_date, acq_time, satellite, instrument,
       confidence, version, bright_t31, frp, daynight, "type",
       CASE WHEN NOT coalesce(isfinite(latitude) AND isfinite(longitude) AND isfinite(brightness) AND isfinite(frp), false)
              THEN 'missing_value'
            WHEN NOT (latitude BETWEEN 14 AND 33 AND longitude BETWEEN -119 AND -86) THEN 'outside_box'
            ELSE 'negative_frp' END AS reason
FROM detections
WHERE NOT coalesce(isfinite(latitude) AND isfinite(longitude) AND isfinite(brightness) AND isfinite(frp)
      AND latitude BETWEEN 14 AND 33 AND longitude BETWEEN -119 AND -86 AND frp >= 0, false)
