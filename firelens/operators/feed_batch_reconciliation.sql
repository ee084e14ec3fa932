-- Declared against delivered rows per feed batch.
WITH d AS (SELECT batch_id, count(*) AS n FROM nrt_detections GROUP BY 1)
SELECT coalesce(b.batch_id, d.batch_id) AS batch_id, b.file_name, b.declared_rows, coalesce(d.n, 0) AS delivered_rows,
       CASE WHEN b.batch_id IS NULL THEN 'unlisted'
            WHEN b.declared_rows IS NULL THEN 'unknown'
            WHEN coalesce(d.n, 0) = b.declared_rows THEN 'ok'
            WHEN coalesce(d.n, 0) < b.declared_rows THEN 'short' ELSE 'extra' END AS status
FROM feed_batches b FULL OUTER JOIN d ON b.batch_id = d.batch_id
