WITH RECURSIVE one_way AS (
    SELECT DISTINCT a.experiment_id AS here, b.experiment_id AS there
    FROM run_links l JOIN src_runs a ON a.run_id = l.run_id JOIN src_runs b ON b.run_id = l.needs
    WHERE a.experiment_id IN (SELECT experiment_id FROM src_experiments)
      AND b.experiment_id IN (SELECT experiment_id FROM src_experiments)
), connected AS (
    SELECT experiment_id, experiment_id AS member FROM src_experiments
    UNION
    SELECT experiment_id, there
    FROM connected JOIN (SELECT here, there FROM one_way UNION SELECT there, here FROM one_way) ON here = member
)
SELECT experiment_id, min(member) AS group_id, count(*) AS group_experiments, coalesce(sum(runs), 0)::BIGINT AS group_runs
FROM connected LEFT JOIN (SELECT experiment_id AS member, count(*) AS runs FROM src_runs GROUP BY 1) USING (member)
GROUP BY 1
