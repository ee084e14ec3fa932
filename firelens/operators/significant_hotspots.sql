-- Getis-Ord Gi* of every 0.1-degree cell with vegetation fires, over itself and the cells around it.
WITH cells AS (
  SELECT CAST(round(round(latitude, 1) * 10) AS INTEGER) AS lat, CAST(round(round(longitude, 1) * 10) AS INTEGER) AS lon, count(*) AS x
  FROM {clean} c WHERE "type" = 0 GROUP BY 1, 2
), totals AS (
  SELECT count(*) AS n, avg(x) AS m, sqrt(avg(x * x) - avg(x) * avg(x)) AS s FROM cells
), around AS (
  SELECT a.lat, a.lon, a.x, sum(b.x) AS near, count(*) AS w
  FROM cells a JOIN cells b ON abs(a.lat - b.lat) <= 1 AND abs(a.lon - b.lon) <= 1 GROUP BY 1, 2, 3
)
SELECT lat / 10.0 AS cell_lat, lon / 10.0 AS cell_lon, x AS detections, CAST(near AS BIGINT) AS nearby_detections,
       (near - m * w) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1.0, 0)), 0) AS z_score
FROM around, totals
