SELECT run_id, if(run_id IN (SELECT run_id FROM src_runs), 'replaced', 'inserted') AS change, experiment_id, status,
       end_time, tags, params
FROM newest_documents
UNION ALL
SELECT run_id, 'untouched', experiment_id, status, end_time, all_tags, params
FROM run_facts
WHERE run_id NOT IN (SELECT run_id FROM newest_documents)
