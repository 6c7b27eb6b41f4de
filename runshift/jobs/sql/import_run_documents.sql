SELECT run_id, delivery_id, experiment_id, status, start_time, end_time, tags, params, metrics FROM newest_documents
