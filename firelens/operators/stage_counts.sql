-- Rows at the raw, clean, model-input and sample stages.
WITH mi AS (
  SELECT count(*) AS n FROM {clean} c
  WHERE acq_date IS NOT NULL AND hour IS NOT NULL AND confidence IS NOT NULL AND is_day IS NOT NULL AND daynight IS NOT NULL
)
SELECT 'raw' AS stage, (SELECT count(*) FROM detections) AS rows
UNION ALL SELECT 'clean', (SELECT count(*) FROM {clean} c)
UNION ALL SELECT 'model_input', (SELECT n FROM mi)
UNION ALL SELECT 'sample', (SELECT least(50000, n) FROM mi)
