-- The box cut into four, and so on down to level 12, wherever a cell holds more than 1000 clean detections.
WITH RECURSIVE rows AS (
  SELECT latitude, longitude, frp FROM {clean} c
), cells AS (
  SELECT 0 AS level, 14.0::DOUBLE AS south, -119.0::DOUBLE AS west, 19.0::DOUBLE AS height, 33.0::DOUBLE AS width, (SELECT count(*) FROM rows) AS n
  UNION ALL
  SELECT level, south, west, height, width, count(*) AS n FROM (
    SELECT c.level + 1 AS level, c.height / 2 AS height, c.width / 2 AS width,
           c.south + CASE WHEN r.latitude >= c.south + c.height / 2 THEN c.height / 2 ELSE 0 END AS south,
           c.west + CASE WHEN r.longitude >= c.west + c.width / 2 THEN c.width / 2 ELSE 0 END AS west
    FROM cells c JOIN rows r ON r.latitude >= c.south AND (r.latitude < c.south + c.height OR c.south + c.height = 33)
      AND r.longitude >= c.west AND (r.longitude < c.west + c.width OR c.west + c.width = -86)
    WHERE c.n > 1000 AND c.level < 12
  ) GROUP BY ALL
)
SELECT c.level, c.south, c.west, c.south + c.height AS north, c.west + c.width AS east, count(*) AS detections, avg(r.frp) AS avg_frp, max(r.frp) AS max_frp
FROM cells c JOIN rows r ON r.latitude >= c.south AND (r.latitude < c.south + c.height OR c.south + c.height = 33)
  AND r.longitude >= c.west AND (r.longitude < c.west + c.width OR c.west + c.width = -86)
WHERE c.n <= 1000 OR c.level = 12
GROUP BY ALL
