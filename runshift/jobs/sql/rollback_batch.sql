SELECT experiment_id, count(*) FILTER (removed) AS runs_removed, count(*) FILTER (NOT removed) AS runs_left,
       sum(if(removed, coalesce(len(tags), 0) + coalesce(len(params), 0) + coalesce(len(metrics), 0), 0))::BIGINT
           AS entries_removed,
       coalesce(sum(list_sum([f.size FOR f IN files])) FILTER (removed), 0)::BIGINT AS bytes_freed
FROM (SELECT *, run_id IN (SELECT target_run_id FROM copy_ledger WHERE batch_id = 'b4') AS removed FROM tgt_runs)
GROUP BY 1
