WITH RECURSIVE active_copies AS (
    SELECT source_run_id AS run_id, target_run_id, t.status AS copy_status
    FROM live_pairs JOIN tgt_runs t ON t.run_id = target_run_id
    WHERE t.lifecycle_stage = 'active'
), flawed AS (
    SELECT target_run_id
    FROM active_copies JOIN source_entries s USING (run_id)
    ANTI JOIN target_entries t ON t.run_id = target_run_id AND t.kind = s.kind AND t.key = s.key
        AND t.text_value IS NOT DISTINCT FROM s.text_value AND t.metric_value IS NOT DISTINCT FROM s.metric_value
    WHERE NOT s.is_store_tag
    UNION
    SELECT target_run_id
    FROM active_copies JOIN run_files s USING (run_id)
    ANTI JOIN target_files t ON t.run_id = target_run_id AND t.path = s.path AND t.size = s.size AND t.checksum = s.checksum
), proofs AS (
    SELECT run_id, status, count(target_run_id) AS copies,
           min(target_run_id) FILTER (copy_status = status AND target_run_id NOT IN (FROM flawed)) AS best
    FROM src_runs LEFT JOIN active_copies USING (run_id)
    GROUP BY run_id, status
), judged AS (
    SELECT *, CASE WHEN status IN ('RUNNING', 'SCHEDULED') THEN 'unfinished'
                   WHEN copies = 0 THEN 'uncopied'
                   WHEN best IS NULL THEN 'differs' END AS obstacle
    FROM proofs
), staying(run_id) AS (
    SELECT run_id FROM judged WHERE obstacle IS NOT NULL
    UNION SELECT needs FROM staying JOIN run_links USING (run_id)
)
SELECT run_id, coalesce(obstacle, CASE WHEN staying.run_id IS NULL THEN 'retired' ELSE 'needed' END) AS action,
       CASE WHEN staying.run_id IS NULL THEN best END AS copy_run_id
FROM judged LEFT JOIN staying USING (run_id)
