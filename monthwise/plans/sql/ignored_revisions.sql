-- Landed points of accepted units whose key is stored with another value.
with d as (select * from {{_counted_series_points}}),
units as (select * from {{_series_units}})
select d.series_id, d.obs_date, d.economy_id, d.indicator, d.run_date, d.batch_id, cast(d.position as integer) as position,
       o.value as stored_value, d.value as landed_value
from d
join units u on u.economy_id = d.economy_id and u.series_group = d.series_group and u.run_date = d.run_date
join observations o on o.series_id = d.series_id and o.obs_date = d.obs_date
where u.accepted and d.position is not null and o.value is distinct from d.value
