SELECT experiment_name, (old_runs IS NULL)::INTEGER AS created_by, coalesce(old_runs, 0) AS runs_before,
       runs_before + coalesce(copies, 0) AS runs_after_first, runs_before + 2 * coalesce(copies, 0) AS runs_after_second
FROM (SELECT name AS experiment_name, count(run_id) AS old_runs
      FROM tgt_experiments LEFT JOIN tgt_runs USING (experiment_id) GROUP BY 1)
FULL JOIN (SELECT experiment_name, count(*) FILTER (ok) AS copies FROM migrated_with_runs GROUP BY 1)
USING (experiment_name)
