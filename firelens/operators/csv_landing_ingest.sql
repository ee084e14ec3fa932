-- Delivered CSV lines parsed by header name into typed raw detection rows (good lines only).
WITH l AS (
  SELECT file_id, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM landing_lines
), h AS (
  SELECT file_id, string_split(text, ',') AS names FROM l WHERE line_no = 1
), d AS (
  SELECT l.file_id, l.line_no, string_split(l.text, ',') AS fields, h.names
  FROM l JOIN h USING (file_id) WHERE l.line_no > 1 AND l.text <> ''
), v AS (
  SELECT file_id, line_no, len(fields) = len(names) AS same,
         nullif(CASE WHEN coalesce(list_position(names, 'latitude'), 0) > 0 THEN fields[list_position(names, 'latitude')] END, '') AS latitude,
         nullif(CASE WHEN coalesce(list_position(names, 'longitude'), 0) > 0 THEN fields[list_position(names, 'longitude')] END, '') AS longitude,
         nullif(CASE WHEN coalesce(list_position(names, 'brightness'), 0) > 0 THEN fields[list_position(names, 'brightness')] END, '') AS brightness,
         nullif(CASE WHEN coalesce(list_position(names, 'scan'), 0) > 0 THEN fields[list_position(names, 'scan')] END, '') AS scan,
         nullif(CASE WHEN coalesce(list_position(names, 'track'), 0) > 0 THEN fields[list_position(names, 'track')] END, '') AS track,
         nullif(CASE WHEN coalesce(list_position(names, 'acq_date'), 0) > 0 THEN fields[list_position(names, 'acq_date')] END, '') AS acq_date,
         nullif(CASE WHEN coalesce(list_position(names, 'acq_time'), 0) > 0 THEN fields[list_position(names, 'acq_time')] END, '') AS acq_time,
         nullif(CASE WHEN coalesce(list_position(names, 'satellite'), 0) > 0 THEN fields[list_position(names, 'satellite')] END, '') AS satellite,
         nullif(CASE WHEN coalesce(list_position(names, 'instrument'), 0) > 0 THEN fields[list_position(names, 'instrument')] END, '') AS instrument,
         nullif(CASE WHEN coalesce(list_position(names, 'confidence'), 0) > 0 THEN fields[list_position(names, 'confidence')] END, '') AS confidence,
         nullif(CASE WHEN coalesce(list_position(names, 'version'), 0) > 0 THEN fields[list_position(names, 'version')] END, '') AS version,
         nullif(CASE WHEN coalesce(list_position(names, 'bright_t31'), 0) > 0 THEN fields[list_position(names, 'bright_t31')] END, '') AS bright_t31,
         nullif(CASE WHEN coalesce(list_position(names, 'frp'), 0) > 0 THEN fields[list_position(names, 'frp')] END, '') AS frp,
         nullif(CASE WHEN coalesce(list_position(names, 'daynight'), 0) > 0 THEN fields[list_position(names, 'daynight')] END, '') AS daynight,
         nullif(CASE WHEN coalesce(list_position(names, 'type'), 0) > 0 THEN fields[list_position(names, 'type')] END, '') AS type
  FROM d
)
SELECT file_id, line_no,
       CAST(latitude AS DOUBLE) AS latitude,
       CAST(longitude AS DOUBLE) AS longitude,
       CAST(brightness AS DOUBLE) AS brightness,
       CAST(scan AS DOUBLE) AS scan,
       CAST(track AS DOUBLE) AS track,
       acq_date,
       CAST(acq_time AS INTEGER) AS acq_time,
       satellite,
       instrument,
       confidence,
       version,
       CAST(bright_t31 AS DOUBLE) AS bright_t31,
       CAST(frp AS DOUBLE) AS frp,
       daynight,
       CAST(type AS INTEGER) AS type
FROM v
WHERE same
  AND (latitude IS NULL OR regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?'))
  AND (longitude IS NULL OR regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?'))
  AND (brightness IS NULL OR regexp_full_match(brightness, '-?[0-9]+(\.[0-9]+)?'))
  AND (scan IS NULL OR regexp_full_match(scan, '-?[0-9]+(\.[0-9]+)?'))
  AND (track IS NULL OR regexp_full_match(track, '-?[0-9]+(\.[0-9]+)?'))
  AND (bright_t31 IS NULL OR regexp_full_match(bright_t31, '-?[0-9]+(\.[0-9]+)?'))
  AND (frp IS NULL OR regexp_full_match(frp, '-?[0-9]+(\.[0-9]+)?'))
  AND (acq_time IS NULL OR (regexp_full_match(acq_time, '-?[0-9]+') AND TRY_CAST(acq_time AS INTEGER) IS NOT NULL))
  AND (type IS NULL OR (regexp_full_match(type, '-?[0-9]+') AND TRY_CAST(type AS INTEGER) IS NOT NULL))
