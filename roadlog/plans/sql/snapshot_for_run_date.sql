-- Lines of the latest run date's snapshot: each file of that date at its latest landing.
WITH d AS (SELECT max(run_date) AS run_date FROM feed_lines),
day AS (SELECT f.* FROM feed_lines f JOIN d USING (run_date)),
latest AS (SELECT file_path, max(landed_at) AS landed_at FROM day GROUP BY file_path)
SELECT day.run_date, day.file_path, day.line_no, timezone('UTC', day.landed_at) AS landed_at, day.body
FROM day JOIN latest USING (file_path, landed_at)
