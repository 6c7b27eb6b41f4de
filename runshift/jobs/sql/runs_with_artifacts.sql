SELECT run_id, experiment_id, artifact_uri FROM src_runs WHERE run_id IN (SELECT run_id FROM src_artifacts)
