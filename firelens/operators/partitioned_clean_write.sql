-- Partitions of the clean table after the feed run replaced the months it covers.
WITH a AS (SELECT year, month, count(*) AS n FROM {clean} c GROUP BY 1, 2),
f AS (SELECT year, month, count(*) AS n FROM {clean_feed} c GROUP BY 1, 2)
SELECT year, month, n AS rows, 'feed' AS source FROM f
UNION ALL
SELECT year, month, n, 'archive' FROM a
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.year IS NOT DISTINCT FROM a.year AND f.month IS NOT DISTINCT FROM a.month)
