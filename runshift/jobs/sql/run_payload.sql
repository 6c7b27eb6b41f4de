SELECT run_id, experiment_id,
       coalesce(list({'key': key, 'value': text_value} ORDER BY key) FILTER (kind = 'tag'), []) AS tags,
       coalesce(list({'key': key, 'value': text_value} ORDER BY key) FILTER (kind = 'param'), []) AS params,
       coalesce(list({'key': key, 'value': metric_value} ORDER BY key) FILTER (kind = 'metric'), []) AS metrics
FROM src_runs LEFT JOIN source_entries USING (run_id)
GROUP BY ALL
