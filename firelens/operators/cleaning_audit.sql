-- Rows read, kept and removed by cleaning.
SELECT (SELECT count(*) FROM detections) AS rows_in,
       (SELECT count(*) FROM {clean} c) AS rows_kept,
       (SELECT count(*) FROM detections) - (SELECT count(*) FROM {clean} c) AS rows_removed
