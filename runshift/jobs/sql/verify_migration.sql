-- A tolerant copy differs from its source only by the files that it lost.
SELECT new_run_id AS target_run_id, run_id AS source_run_id,
       if(files_ok OR files = 0, 'faithful', 'different') AS verdict,
       0 AS differing_entries, if(files_ok, 0, files) AS differing_files, 0 AS differing_fields, 0 AS differing_points
FROM copied
