-- Branches added, removed or moved between consecutive reads.
WITH reads AS (
  SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS i
  FROM (SELECT DISTINCT snapshot_ts FROM branch_snapshots)),
clean AS (
  SELECT r.i, b.branch_id, min(b.cpy_id) AS cpy_id
  FROM branch_snapshots b JOIN reads r USING (snapshot_ts)
  WHERE b.branch_id IS NOT NULL AND b.cpy_id IS NOT NULL
  GROUP BY r.i, b.branch_id
  HAVING count(DISTINCT b.cpy_id) = 1),
pairs AS (
  SELECT coalesce(cur.i, prev.i + 1) AS i,
         coalesce(cur.branch_id, prev.branch_id) AS branch_id,
         prev.cpy_id AS old_cpy_id, cur.cpy_id AS new_cpy_id
  FROM clean cur FULL OUTER JOIN clean prev
    ON cur.i = prev.i + 1 AND cur.branch_id = prev.branch_id)
SELECT r.snapshot_ts, p.branch_id,
       CASE WHEN p.old_cpy_id IS NULL THEN 'added'
            WHEN p.new_cpy_id IS NULL THEN 'removed'
            ELSE 'moved' END AS change,
       p.old_cpy_id, p.new_cpy_id
FROM pairs p JOIN reads r ON r.i = p.i
WHERE p.i >= 2
  AND (p.old_cpy_id IS NULL OR p.new_cpy_id IS NULL OR p.old_cpy_id <> p.new_cpy_id)
