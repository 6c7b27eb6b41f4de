WITH RECURSIVE parents AS (
    SELECT run_id, value AS parent_id FROM src_runs JOIN run_tags USING (run_id) WHERE key = 'sys.parentRunId' AND value <> ''
), descent AS (
    SELECT run_id, run_id AS root_run_id, 0 AS depth, if(parent_id IS NULL, 'rooted', 'broken') AS state
    FROM src_runs LEFT JOIN parents USING (run_id)
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT run_id FROM src_runs)
    UNION ALL
    SELECT p.run_id, root_run_id, depth + 1, state FROM descent d JOIN parents p ON p.parent_id = d.run_id
)
SELECT run_id, root_run_id, depth, coalesce(state, 'cycle') AS state FROM src_runs LEFT JOIN descent USING (run_id)
