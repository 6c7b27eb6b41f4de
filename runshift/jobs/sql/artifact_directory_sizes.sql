SELECT experiment_id, if(depth = 0, '', array_to_string(string_split(path, '/')[1:depth], '/')) AS directory,
       depth::INTEGER AS depth, count(DISTINCT run_id) AS runs, count(*) AS files, coalesce(sum(size), 0)::BIGINT AS bytes
FROM (SELECT *, unnest(range(len(string_split(path, '/')))) AS depth FROM run_files WHERE NOT unsafe)
JOIN src_runs USING (run_id)
GROUP BY 1, 2, 3
