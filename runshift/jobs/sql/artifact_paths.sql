SELECT run_id, path, rtrim(artifact_uri, '/') || '/' || path AS source_uri,
       rtrim(target_location, '/') || '/' || new_run_id || '/artifacts/' || path AS target_uri,
       ok AND files_ok AS arrives
FROM run_files JOIN attempted USING (run_id) WHERE NOT unsafe
