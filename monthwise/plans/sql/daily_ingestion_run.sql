-- One report row per economy, run and source of the daily ingestion.
with runs as (
    select distinct cast(requested_at as date) as run_date from series_batches
    union
    select distinct cast(requested_at as date) from survey_pages
),
expected as (
    select distinct r.economy_id, r.series_group as source, runs.run_date
    from series_registry r cross join runs
    where r.active
),
series_units as (select * from {{_series_units}}),
series_inserted as (
    select economy_id, series_group, run_date, count(*) as n from {{_series_inserts}} group by 1, 2, 3
),
survey_units as (select * from {{_survey_units}}),
survey_inserted as (select economy_id, run_date, count(*) as n from {{_survey_inserts}} group by 1, 2),
gate as (select * from {{ingestion_quality_gate}}),
rows as (
    select e.economy_id, e.run_date, e.source, coalesce(u.rows_sent, 0) as rows_sent, coalesce(i.n, 0) as rows_inserted,
           case when u.accepted = false then 'rejected' else 'loaded' end as status
    from expected e
    left join series_units u on u.economy_id = e.economy_id and u.series_group = e.source and u.run_date = e.run_date
    left join series_inserted i on i.economy_id = e.economy_id and i.series_group = e.source and i.run_date = e.run_date
    union all
    select u.economy_id, u.run_date, 'survey', u.rows_sent, coalesce(i.n, 0),
           case when u.accepted then 'loaded' else 'rejected' end
    from survey_units u
    left join survey_inserted i on i.economy_id = u.economy_id and i.run_date = u.run_date
)
select r.economy_id, r.run_date, r.source, cast(r.rows_sent as bigint) as rows_sent,
       cast(r.rows_inserted as bigint) as rows_inserted, r.status, coalesce(g.passed, false) as gate_passed
from rows r
left join gate g on g.economy_id = r.economy_id and g.run_date = r.run_date
