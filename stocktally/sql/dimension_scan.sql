-- Branch and company texts of every row of the latest read, uncleaned.
SELECT branch_id, cpy_id
FROM branch_snapshots
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM branch_snapshots)
