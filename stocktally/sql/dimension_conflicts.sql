-- Branches mapped to two or more companies within one read.
SELECT snapshot_ts, branch_id,
       list_sort(list(DISTINCT cpy_id)) AS companies,
       count(*) AS row_count
FROM branch_snapshots
WHERE branch_id IS NOT NULL AND cpy_id IS NOT NULL
GROUP BY snapshot_ts, branch_id
HAVING count(DISTINCT cpy_id) >= 2
