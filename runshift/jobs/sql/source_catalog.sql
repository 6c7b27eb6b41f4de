SELECT * FROM src_experiments WHERE lifecycle_stage = 'active'
