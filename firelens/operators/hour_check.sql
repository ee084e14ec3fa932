-- Padding, hour and validity per distinct acquisition time of the clean rows.
SELECT acq_time, lpad(CAST(acq_time AS VARCHAR), 4, '0') AS acq_hhmm,
       TRY_CAST(substr(lpad(CAST(acq_time AS VARCHAR), 4, '0'), 1, 2) AS INTEGER) AS hour,
       coalesce(acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59, false) AS valid,
       count(*) AS detections
FROM {clean} c GROUP BY acq_time
