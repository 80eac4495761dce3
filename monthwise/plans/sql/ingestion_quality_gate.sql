-- Coverage gate per economy and run of the landed series payloads.
with units as (select * from {{_series_units}}),
inserts as (select * from {{_series_inserts}}),
economy_runs as (select distinct economy_id, cast(requested_at as date) as run_date from series_batches),
sent as (select economy_id, run_date, sum(rows_sent) as n from units where accepted group by 1, 2),
required as (select distinct economy_id, series_group from series_registry where active),
available as (
    select economy_id, series_group, min(since) as since from (
        select distinct economy_id, series_group, date '0001-01-01' as since from observations
        union all
        select economy_id, series_group, min(run_date) from inserts group by 1, 2
    ) group by 1, 2
),
missing as (
    select e.economy_id, e.run_date, list_sort(list(distinct r.series_group)) as groups
    from economy_runs e
    join required r on r.economy_id = e.economy_id
    left join available a on a.economy_id = r.economy_id and a.series_group = r.series_group
    where a.since is null or a.since > e.run_date
    group by 1, 2
)
select e.economy_id, e.run_date, cast(coalesce(s.n, 0) as bigint) as series_sent,
       coalesce(m.groups, []::varchar[]) as empty_groups,
       coalesce(s.n, 0) > 0 and len(coalesce(m.groups, []::varchar[])) = 0 as passed
from economy_runs e
left join sent s on s.economy_id = e.economy_id and s.run_date = e.run_date
left join missing m on m.economy_id = e.economy_id and m.run_date = e.run_date
