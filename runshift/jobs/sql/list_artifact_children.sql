SELECT DISTINCT run_id, segments[1] AS directory, segments[1] || '/' || segments[2] AS path, len(segments) > 2 AS is_dir,
       if(is_dir, NULL, size) AS size
FROM (SELECT run_id, size, string_split(path, '/') AS segments FROM run_files WHERE NOT unsafe)
WHERE len(segments) > 1
