-- Rows the series load appends, with their run date.
with d as (select * from {{_counted_series_points}}),
units as (select * from {{_series_units}}),
points as (
    select d.* from d
    join units u on u.economy_id = d.economy_id and u.series_group = d.series_group and u.run_date = d.run_date
    where u.accepted and d.position is not null
),
fresh as (
    select * from points p
    where not exists (select 1 from observations o where o.series_id = p.series_id and o.obs_date = p.obs_date)
),
winners as (
    select * from fresh
    qualify row_number() over (partition by series_id, obs_date order by run_date, landed_at, batch_id, position) = 1
),
load_times as (
    select run_date, max(landed_at) as load_time from {{_counted_series_batches}} group by 1
)
select w.series_id, w.economy_id, w.indicator, w.series_group, w.obs_date, w.value, l.load_time as ingested_at,
       w.run_date
from winners w join load_times l on l.run_date = w.run_date
