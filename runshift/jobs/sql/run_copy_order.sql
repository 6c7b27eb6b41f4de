WITH RECURSIVE placed(run_id, copy_round) USING KEY (run_id) AS (
    SELECT run_id, 0 FROM src_runs WHERE run_id NOT IN (SELECT run_id FROM run_links)
    UNION ALL
    SELECT l.run_id, max(p.copy_round) + 1 FROM run_links l LEFT JOIN recurring.placed p ON p.run_id = l.needs
    WHERE l.run_id IN (SELECT x.run_id FROM run_links x JOIN placed fresh ON fresh.run_id = x.needs)
    GROUP BY 1
    HAVING count(p.run_id) = count(*)
)
SELECT run_id, (SELECT count(*) FROM run_links l WHERE l.run_id = r.run_id) AS dependencies, copy_round
FROM src_runs r LEFT JOIN placed USING (run_id)
