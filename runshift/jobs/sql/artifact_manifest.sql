SELECT run_id, path, rtrim(artifact_uri, '/') || '/' || path AS source_uri,
       'staging/' || run_id || '/' || path AS destination, regexp_extract(path, '(?s)^(.*)/', 1) AS directory, size
FROM run_files JOIN src_runs USING (run_id)
WHERE NOT unsafe
