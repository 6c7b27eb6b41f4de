SELECT * FROM src_experiments WHERE experiment_id = '1'
