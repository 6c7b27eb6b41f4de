SELECT run_id, artifact_uri FROM src_runs
