SELECT * FROM src_experiments
