SELECT experiment_id, work,
       [1, 2, 3, 4, 5, 6, 7, 8, 8, 7, 6, 5, 4, 3, 2, 1][(row_number() OVER (ORDER BY work DESC, experiment_id) - 1) % 16 + 1]
           AS wave
FROM (SELECT experiment_id, coalesce(sum(2 + params + metrics + files), 0)::BIGINT AS work
      FROM src_experiments LEFT JOIN run_facts USING (experiment_id) GROUP BY 1)
