-- Latest read as a branch -> company lookup (nulls skipped, duplicates collapsed).
SELECT DISTINCT branch_id, cpy_id
FROM branch_snapshots
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM branch_snapshots)
  AND branch_id IS NOT NULL AND cpy_id IS NOT NULL
