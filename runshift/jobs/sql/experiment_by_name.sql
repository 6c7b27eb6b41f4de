SELECT * FROM src_experiments WHERE name = '/Shared/forecast/demand'
