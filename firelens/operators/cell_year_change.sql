-- Detections per cell and year beside the year before.
WITH per_year AS (
  SELECT round(latitude, 1) AS cell_lat, round(longitude, 1) AS cell_lon, year, count(*) AS n
  FROM {clean} c WHERE acq_date IS NOT NULL GROUP BY 1, 2, 3
), shifted AS (SELECT cell_lat, cell_lon, year + 1 AS year, n AS prev FROM per_year)
SELECT coalesce(a.cell_lat, b.cell_lat) AS cell_lat, coalesce(a.cell_lon, b.cell_lon) AS cell_lon,
       CAST(coalesce(a.year, b.year) AS INTEGER) AS year,
       coalesce(a.n, 0) AS detections, coalesce(b.prev, 0) AS prev_detections,
       coalesce(a.n, 0) - coalesce(b.prev, 0) AS change
FROM per_year a FULL OUTER JOIN shifted b ON a.cell_lat = b.cell_lat AND a.cell_lon = b.cell_lon AND a.year = b.year
WHERE coalesce(a.year, b.year) IN (SELECT DISTINCT year FROM per_year)
