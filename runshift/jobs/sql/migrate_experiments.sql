WITH waves AS (
    SELECT experiment_id AS source_experiment_id,
           [1, 2, 2, 1][(row_number() OVER (ORDER BY work DESC, experiment_id) - 1) % 4 + 1] AS wave
    FROM (SELECT experiment_id, coalesce(sum(2 + params + metrics + files), 0) AS work
          FROM src_experiments LEFT JOIN run_facts USING (experiment_id) GROUP BY 1)
)
SELECT source_experiment_id, experiment_name, created, target_experiment_id, count(run_id) AS total_runs,
       count(*) FILTER (ok) AS successful_runs, count(*) FILTER (NOT ok) AS failed_runs, wave
FROM migrated_with_runs JOIN waves USING (source_experiment_id)
GROUP BY ALL
