WITH
store_tags(key) AS (VALUES ('sys.parentRunId'), ('sys.user'), ('sys.workspace.runURL')),
stages(stage, stage_rank) AS (VALUES ('create', 1), ('params', 2), ('metrics', 3), ('artifacts', 4), ('status', 5)),
run_tags AS (SELECT DISTINCT * FROM src_tags),
kept_tags AS (SELECT * FROM run_tags WHERE key NOT IN (SELECT key FROM store_tags)),
run_params AS (SELECT DISTINCT * FROM src_params),
latest_metrics AS (
    SELECT * FROM src_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC, logged_time DESC, value DESC) = 1
),
run_files AS (
    SELECT DISTINCT run_id, path, octet_length(content) AS size, md5(content) AS checksum,
           list_has_any(string_split(path, '/'), ['', '.', '..']) AS unsafe
    FROM src_artifacts
),
source_entries AS (
    SELECT run_id, 'tag' AS kind, key, value AS text_value, NULL::DOUBLE AS metric_value,
           key IN (SELECT key FROM store_tags) AS is_store_tag
    FROM run_tags
    UNION ALL SELECT run_id, 'param', key, value, NULL, false FROM run_params
    UNION ALL SELECT run_id, 'metric', key, NULL, value, false FROM latest_metrics
),
target_entries AS (
    SELECT run_id, 'tag' AS kind, e.key AS key, e.value AS text_value, NULL::DOUBLE AS metric_value,
           e.key IN (SELECT key FROM store_tags) AS is_store_tag
    FROM (SELECT run_id, unnest(tags) AS e FROM tgt_runs)
    UNION ALL SELECT run_id, 'param', e.key, e.value, NULL, false FROM (SELECT run_id, unnest(params) AS e FROM tgt_runs)
    UNION ALL SELECT run_id, 'metric', e.key, NULL, e.value, false FROM (SELECT run_id, unnest(metrics) AS e FROM tgt_runs)
),
target_files AS (SELECT run_id, f.path, f.size, f.checksum FROM (SELECT run_id, unnest(files) AS f FROM tgt_runs)),
-- Every source run with what it holds and the faults that it meets.
run_facts AS (
    SELECT r.*,
           md5('run:cutover:' || r.run_id) AS new_run_id,
           (SELECT count(*) FROM run_tags x WHERE x.run_id = r.run_id) AS all_tags,
           (SELECT count(*) FROM run_tags x WHERE x.run_id = r.run_id AND key <> 'sys.parentRunId') AS strict_tags,
           (SELECT count(*) FROM kept_tags x WHERE x.run_id = r.run_id) AS tags,
           (SELECT count(*) FROM run_params x WHERE x.run_id = r.run_id) AS params,
           (SELECT count(*) FROM latest_metrics x WHERE x.run_id = r.run_id) AS metrics,
           (SELECT count(*) FROM run_files x WHERE x.run_id = r.run_id) AS files,
           (SELECT coalesce(sum(size), 0) FROM run_files x WHERE x.run_id = r.run_id)::BIGINT AS bytes,
           r.run_id NOT IN (SELECT run_id FROM run_faults WHERE stage IN ('create', 'params', 'metrics', 'status')) AS ok,
           r.run_id NOT IN (
               SELECT run_id FROM run_faults WHERE stage = 'artifacts'
               UNION SELECT run_id FROM run_files WHERE unsafe OR size IS NULL
           ) AS files_ok
    FROM src_runs r
),
migrated AS (
    SELECT s.experiment_id AS source_experiment_id, s.name AS experiment_name, t.experiment_id AS matched_id,
           t.lifecycle_stage AS matched_stage, t.experiment_id IS NULL AS created,
           coalesce(t.experiment_id, md5('experiment:cutover:' || s.name)) AS target_experiment_id,
           coalesce(nullif(t.artifact_location, ''), 'artifacts-table:/' || target_experiment_id) AS target_location
    FROM src_experiments s LEFT JOIN tgt_experiments t ON t.name = s.name
    WHERE s.experiment_id NOT IN (SELECT experiment_id FROM experiment_faults)
),
-- Migrated experiments with their runs; one without runs has a single row of nulls.
migrated_with_runs AS (SELECT * FROM migrated LEFT JOIN run_facts ON experiment_id = source_experiment_id),
attempted AS (SELECT * FROM migrated_with_runs WHERE run_id IS NOT NULL),
copied AS (SELECT * FROM attempted WHERE ok),
live_copies AS (SELECT DISTINCT * FROM copy_ledger WHERE target_run_id IN (SELECT run_id FROM tgt_runs)),
live_pairs AS (SELECT * FROM live_copies WHERE source_run_id IN (SELECT run_id FROM src_runs)),
newest_copies AS (
    SELECT * FROM live_copies
    QUALIFY row_number() OVER (PARTITION BY source_run_id ORDER BY copied_at DESC, target_run_id DESC) = 1
),
run_links AS (
    SELECT DISTINCT * FROM (
        SELECT run_id, value AS needs FROM src_tags WHERE key = 'sys.parentRunId'
        UNION ALL SELECT run_id, regexp_extract(value, '^runs:/([^/]+)', 1) FROM src_params
    )
    WHERE needs NOT IN (run_id, '') AND run_id IN (SELECT run_id FROM src_runs) AND needs IN (SELECT run_id FROM src_runs)
),
parsed_documents AS (
    -- DuckDB also reads bare NaN and trailing commas, which are not JSON.
    SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
                  regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
              ) THEN body::JSON END AS doc
    FROM run_documents
),
checked_documents AS (
    SELECT *, doc ->> '$.info.run_id' AS run_id, doc ->> '$.info.experiment_id' AS experiment_id,
        CASE
            WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
            WHEN doc IS NULL OR json_type(doc) <> 'OBJECT'
              OR len(list_filter(json_type(doc, ['$.info', '$.data', '$.data.tags', '$.data.params', '$.data.metrics']),
                                 lambda t: t NOT IN ('OBJECT', 'NULL'))) > 0
              OR len(list_filter(json_type(doc, ['$.info.run_id', '$.info.experiment_id', '$.info.status',
                                                 '$.info.lifecycle_stage', '$.info.artifact_uri'])
                                 || json_type(doc, '$.data.tags.*') || json_type(doc, '$.data.params.*'),
                                 lambda t: t NOT IN ('VARCHAR', 'NULL'))) > 0
              OR len(list_filter(json_type(doc, ['$.info.start_time', '$.info.end_time']),
                                 lambda t: t NOT IN ('BIGINT', 'UBIGINT', 'NULL'))) > 0
              OR len(list_filter(json_extract(doc, '$.data.metrics.*'),
                                 lambda v: json_type(v) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                                       AND v::VARCHAR NOT IN ('"NaN"', '"Infinity"', '"-Infinity"'))) > 0
                THEN 'malformed'
            WHEN coalesce(doc ->> '$.info.run_id', '') = '' THEN 'no_run_id'
            WHEN NOT coalesce((doc ->> '$.info.experiment_id') IN (SELECT experiment_id FROM src_experiments), false)
                THEN 'unknown_experiment'
        END AS reason
    FROM parsed_documents
),
newest_documents AS (
    SELECT run_id, delivery_id, exported_at, experiment_id, doc ->> '$.info.status' AS status,
           try_cast(doc ->> '$.info.start_time' AS BIGINT) AS start_time,
           try_cast(doc ->> '$.info.end_time' AS BIGINT) AS end_time,
           coalesce(json_keys(doc, '$.data.tags'), []) AS tag_keys,
           len(tag_keys) AS tags,
           coalesce(len(json_keys(doc, '$.data.params')), 0) AS params,
           coalesce(len(json_keys(doc, '$.data.metrics')), 0) AS metrics
    FROM checked_documents WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC, delivery_id DESC) = 1
)
