SELECT run_id AS source_run_id, new_run_id AS target_run_id, path, size, checksum
FROM copied JOIN run_files USING (run_id)
WHERE files_ok
