SELECT name, CASE WHEN old_runs IS NULL THEN 'created' WHEN copies IS NULL THEN 'untouched' ELSE 'replaced' END AS action,
       if(action = 'replaced', old_runs, 0) AS runs_removed, coalesce(copies, 0) AS runs_added,
       coalesce(copies, old_runs) AS runs_after
FROM (SELECT name, count(run_id) AS old_runs FROM tgt_experiments LEFT JOIN tgt_runs USING (experiment_id) GROUP BY 1)
FULL JOIN (SELECT experiment_name AS name, count(*) FILTER (ok) AS copies FROM migrated_with_runs GROUP BY 1) USING (name)
