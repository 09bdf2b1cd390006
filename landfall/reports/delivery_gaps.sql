WITH active AS (SELECT DISTINCT src_path, modified_at::DATE AS day FROM landing_files),
calendar AS (
    SELECT src_path, unnest(generate_series(min(day), (SELECT max(day) FROM active), INTERVAL 1 DAY))::DATE AS day
    FROM active GROUP BY 1),
silent AS (
    SELECT *, day - (row_number() OVER (PARTITION BY src_path ORDER BY day))::INTEGER AS stretch
    FROM calendar ANTI JOIN active USING (src_path, day))
SELECT src_path, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS gap_days,
    max(day) = (SELECT max(day) FROM active) AS still_open
FROM silent GROUP BY src_path, stretch
