-- Output check: feature rows written on or after 2026-10-01 00:00:00 (one day before 2026-10-02).
SELECT count(*) AS row_count, count(*) > 0 AS passed
FROM feature_snapshots WHERE batch_run_ts >= TIMESTAMP '2026-10-01 00:00:00'
