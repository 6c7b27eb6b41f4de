SELECT DISTINCT run_id, segments[1] AS path, len(segments) > 1 AS is_dir, if(is_dir, NULL, size) AS size
FROM (SELECT run_id, size, string_split(path, '/') AS segments FROM run_files WHERE NOT unsafe)
