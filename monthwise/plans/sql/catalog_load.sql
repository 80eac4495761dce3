-- The indicator dimension as stored (the shared catalog passes its checks).
select indicator, code, full_name, unit, frequency, series_group, monthly_rule, publisher from indicator_catalog
