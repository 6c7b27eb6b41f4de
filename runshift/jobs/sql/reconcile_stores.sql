SELECT name, s.experiment_id AS source_experiment_id, t.experiment_id AS target_experiment_id,
       (SELECT count(*) FROM src_runs r WHERE r.experiment_id = s.experiment_id) AS source_runs,
       (SELECT count(*) FROM tgt_runs r WHERE r.experiment_id = t.experiment_id) AS target_runs,
       (SELECT count(*) FROM src_runs r
        WHERE r.experiment_id = s.experiment_id AND run_id NOT IN (SELECT source_run_id FROM live_copies)) AS uncopied_runs,
       (SELECT count(*) FROM tgt_runs r
        WHERE r.experiment_id = t.experiment_id AND run_id NOT IN (SELECT target_run_id FROM copy_ledger)) AS unlogged_runs
FROM src_experiments s FULL JOIN tgt_experiments t USING (name)
