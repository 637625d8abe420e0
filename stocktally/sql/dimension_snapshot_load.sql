-- Every read cleaned: one row per (read, branch).
SELECT DISTINCT snapshot_ts, branch_id, cpy_id
FROM branch_snapshots
WHERE branch_id IS NOT NULL AND cpy_id IS NOT NULL
