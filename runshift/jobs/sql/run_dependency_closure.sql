WITH RECURSIVE reached(run_id, hops) USING KEY (run_id) AS (
    SELECT run_id, 0 FROM src_runs WHERE experiment_id = '2'
    UNION ALL
    SELECT DISTINCT needs, hops + 1 FROM reached JOIN run_links USING (run_id)
    WHERE needs NOT IN (SELECT run_id FROM recurring.reached)
)
SELECT run_id, experiment_id, hops FROM reached JOIN src_runs USING (run_id)
