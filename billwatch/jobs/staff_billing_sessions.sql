-- Bursts of exports per site, closed after three days without one.
WITH files AS (
    SELECT split_part(source_file, '/', 1) AS site, source_file, exported_at, count(*) AS lines FROM billing_lines GROUP BY ALL
),
starts AS (
    SELECT *, coalesce(exported_at >= lag(exported_at) OVER (PARTITION BY site ORDER BY exported_at) + INTERVAL 3 DAYS, true) AS opens
    FROM files
),
bursts AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY site ORDER BY exported_at) AS burst FROM starts
)
SELECT site, min(exported_at) AS started, max(exported_at) AS ended, count(DISTINCT source_file) AS files, sum(lines) AS lines
FROM bursts GROUP BY site, burst
