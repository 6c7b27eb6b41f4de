SELECT sha256(content) AS sha256, octet_length(content) AS size, count(*) AS files, count(DISTINCT run_id) AS runs,
       size * (files - 1) AS bytes_saved, min(run_id) AS first_run_id, first(path ORDER BY run_id, path) AS first_path
FROM (SELECT DISTINCT * FROM src_artifacts WHERE octet_length(content) > 0)
GROUP BY content
HAVING count(*) > 1
