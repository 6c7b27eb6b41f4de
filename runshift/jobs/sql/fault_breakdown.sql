SELECT ['class', 'stage', NULL, 'total'][grouping(f.stage, f.error_class) + 1] AS level, coalesce(f.stage, '*') AS stage,
       coalesce(f.error_class, '*') AS error_class, count(*) AS faults, count(DISTINCT run_id) AS runs
FROM (SELECT DISTINCT *, coalesce(nullif(lower(trim(split_part(error, ':', 1), ' ')), ''), 'unknown') AS error_class
      FROM run_faults) f
GROUP BY ROLLUP (f.stage, f.error_class)
