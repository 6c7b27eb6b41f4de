SELECT run_id, key, text_value AS old_value, target_run_id IS NOT NULL AS resolved,
       coalesce('runs:/' || target_run_id || regexp_replace(text_value, '^runs:/[^/]+', ''), text_value) AS new_value
FROM target_entries LEFT JOIN newest_copies ON source_run_id = regexp_extract(text_value, '^runs:/([^/]+)', 1)
WHERE kind = 'param' AND regexp_matches(text_value, '^runs:/[^/]')
