WITH ranked AS (
    SELECT target_run_id, source_run_id, end_time,
           first(target_run_id) OVER alike AS keep_run_id, first(end_time) OVER alike AS kept_end_time
    FROM live_copies JOIN tgt_runs ON run_id = target_run_id LEFT JOIN (
        SELECT run_id, count(*) FILTER (is_store_tag) AS own_tags,
               list((kind, key, text_value, metric_value) ORDER BY kind, key) FILTER (NOT is_store_tag) AS content
        FROM target_entries GROUP BY run_id
    ) USING (run_id)
    WHERE run_id NOT IN (SELECT run_id FROM target_files WHERE checksum IS NULL)
    WINDOW alike AS (
        PARTITION BY source_run_id, experiment_id, status, lifecycle_stage, content, list_sort(coalesce(files, []))
        ORDER BY start_time NULLS LAST, coalesce(own_tags, 0) DESC, end_time IS NULL, target_run_id
    )
)
SELECT target_run_id, source_run_id, keep_run_id FROM ranked
WHERE target_run_id <> keep_run_id AND (end_time IS NULL OR end_time = kept_end_time) AND target_run_id NOT IN (
    SELECT if(kind = 'tag', text_value, regexp_extract(text_value, '^runs:/([^/]+)', 1)) FROM target_entries
    WHERE text_value IS NOT NULL AND (kind = 'param' OR key = 'sys.parentRunId')
) AND target_run_id NOT IN (
    SELECT target_run_id FROM (
        SELECT target_run_id, key, text_value FROM ranked JOIN target_entries ON run_id = target_run_id WHERE is_store_tag
        EXCEPT
        SELECT target_run_id, key, text_value FROM ranked JOIN target_entries ON run_id = keep_run_id WHERE is_store_tag
    )
)
