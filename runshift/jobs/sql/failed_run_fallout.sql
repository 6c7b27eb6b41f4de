WITH RECURSIVE reached(run_id, hops, cause_run_id) USING KEY (run_id) AS (
    SELECT run_id, 0, run_id FROM src_runs WHERE run_id NOT IN (SELECT run_id FROM copied)
    UNION ALL
    SELECT l.run_id, min(hops) + 1, min(cause_run_id) FROM reached r JOIN run_links l ON l.needs = r.run_id
    WHERE l.run_id NOT IN (SELECT run_id FROM recurring.reached)
    GROUP BY 1
)
SELECT * FROM reached WHERE hops > 0
