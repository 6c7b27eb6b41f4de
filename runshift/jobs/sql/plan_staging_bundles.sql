SELECT run_id, bytes, (sum(bytes) OVER (ORDER BY start_time DESC NULLS LAST, run_id) - bytes)::BIGINT AS bytes_before,
       bytes_before // 1000000 AS bundle
FROM run_facts
WHERE files > 0
