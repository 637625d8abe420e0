-- Runs of consecutive reads in which a branch keeps one company.
WITH reads AS (
  SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS i
  FROM (SELECT DISTINCT snapshot_ts FROM branch_snapshots)),
clean AS (
  SELECT r.i, r.snapshot_ts, b.branch_id, min(b.cpy_id) AS cpy_id
  FROM branch_snapshots b JOIN reads r USING (snapshot_ts)
  WHERE b.branch_id IS NOT NULL AND b.cpy_id IS NOT NULL
  GROUP BY r.i, r.snapshot_ts, b.branch_id
  HAVING count(DISTINCT b.cpy_id) = 1),
marked AS (
  SELECT *, CASE WHEN lag(i) OVER w = i - 1 AND lag(cpy_id) OVER w = cpy_id THEN 0 ELSE 1 END AS new_run
  FROM clean WINDOW w AS (PARTITION BY branch_id ORDER BY i)),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY branch_id ORDER BY i) AS run FROM marked),
spans AS (
  SELECT branch_id, run, min(cpy_id) AS cpy_id, min(snapshot_ts) AS valid_from, max(i) + 1 AS next_i
  FROM runs GROUP BY branch_id, run)
SELECT s.branch_id, s.cpy_id, s.valid_from, r.snapshot_ts AS valid_to
FROM spans s LEFT JOIN reads r ON r.i = s.next_i
