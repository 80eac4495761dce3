-- Rows the survey load appends, with their run date.
with d as (select * from {{_counted_survey_items}}),
units as (select * from {{_survey_units}}),
kept as (
    select d.* from d join units u on u.economy_id = d.economy_id and u.run_date = d.run_date
    where u.accepted and d.error is null and d.canonical
),
fresh as (
    select * from kept k
    where not exists (select 1 from forecast_surveys s where s.economy_id = k.economy_id and s.indicator = 'ipca'
                      and s.horizon = '12m' and s.survey_date = k.survey_date)
),
winners as (
    select * from fresh
    qualify row_number() over (partition by economy_id, survey_date
                               order by run_date, requested_at, request_id, position) = 1
),
load_times as (
    select run_date, max(requested_at) as load_time
    from (select *, cast(requested_at as date) as run_date from survey_pages
          qualify row_number() over (partition by economy_id, cast(requested_at as date), page_skip
                                     order by attempt desc, request_id desc) = 1)
    group by 1
)
select w.economy_id, 'ipca' as indicator, '12m' as horizon, w.survey_date, try_cast(w.median as decimal(12, 4)) as median,
       try_cast(w.mean as decimal(12, 4)) as mean, w.respondents, l.load_time as ingested_at, w.run_date
from winners w join load_times l on l.run_date = w.run_date
