-- Landings of files under raw/ named incidents_NNN.json, with line counts, landings per file,
-- the current landing and the days between run date and landing (UTC).
WITH landings AS (
  SELECT file_path, landed_at, min(run_date) AS run_date, count(*) AS lines
  FROM feed_lines
  WHERE starts_with(file_path, 'raw/') AND regexp_matches(file_path, 'incidents_[0-9]+\.json$')
  GROUP BY file_path, landed_at
),
per_file AS (
  SELECT file_path, CAST(count(*) AS INTEGER) AS landing_count, max(landed_at) AS latest
  FROM landings GROUP BY file_path
)
SELECT l.file_path, timezone('UTC', l.landed_at) AS landed_at, l.run_date, l.lines, p.landing_count,
       l.landed_at = p.latest AS current,
       CAST(date_diff('day', l.run_date, CAST(timezone('UTC', l.landed_at) AS DATE)) AS INTEGER) AS days_late
FROM landings l JOIN per_file p USING (file_path)
