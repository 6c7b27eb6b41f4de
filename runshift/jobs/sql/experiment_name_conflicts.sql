SELECT s.experiment_id AS source_experiment_id, s.name AS source_name, other_store,
       o.experiment_id AS other_experiment_id, o.name AS other_name
FROM src_experiments s
JOIN (SELECT 'source' AS other_store, * FROM src_experiments UNION ALL SELECT 'target', * FROM tgt_experiments) o
    ON lower(trim(nfc_normalize(s.name), ' ')) = lower(trim(nfc_normalize(o.name), ' '))
WHERE s.name <> o.name
