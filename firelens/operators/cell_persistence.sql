-- First and last date, active days and longest run of consecutive days per grid cell.
WITH days AS (
  SELECT round(latitude, 1) AS cell_lat, round(longitude, 1) AS cell_lon, acq_date, count(*) AS n
  FROM {clean} c WHERE acq_date IS NOT NULL GROUP BY 1, 2, 3
), islands AS (
  SELECT *, acq_date - CAST(row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY acq_date) AS INTEGER) AS island FROM days
), runs AS (
  SELECT cell_lat, cell_lon, island, count(*) AS run_days FROM islands GROUP BY 1, 2, 3
)
SELECT d.cell_lat, d.cell_lon, d.detections, d.first_date, d.last_date, d.active_days, r.longest_run
FROM (SELECT cell_lat, cell_lon, sum(n) AS detections, min(acq_date) AS first_date, max(acq_date) AS last_date,
             count(*) AS active_days FROM days GROUP BY 1, 2) d
JOIN (SELECT cell_lat, cell_lon, max(run_days) AS longest_run FROM runs GROUP BY 1, 2) r USING (cell_lat, cell_lon)
