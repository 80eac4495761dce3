-- Series units (economy, group, run) with a counted payload: accepted or not, and points sent.
with d as (select * from {{_counted_series_points}}),
rejected as (
    select distinct economy_id, series_group, run_date from d
    where error is not null or (position is not null and (not coalesce(series_id > 0, false) or indicator is null))
),
points as (
    select economy_id, series_group, run_date, count(*) as n from d where position is not null group by 1, 2, 3
)
select u.economy_id, u.series_group, u.run_date, r.economy_id is null as accepted,
       case when r.economy_id is null then coalesce(p.n, 0) else 0 end as rows_sent
from (select distinct economy_id, series_group, run_date from {{_counted_series_batches}}) u
left join rejected r on r.economy_id = u.economy_id and r.series_group = u.series_group and r.run_date = u.run_date
left join points p on p.economy_id = u.economy_id and p.series_group = u.series_group and p.run_date = u.run_date
