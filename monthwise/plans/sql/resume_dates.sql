-- Inclusive resume date per economy and source; backfill from 2016-01-01.
with sources as (
    select unnest(['inflacao', 'juros', 'cambio', 'credito', 'survey']) as source
),
last_dates as (
    select economy_id, series_group as source, max(obs_date) as last_date
    from observations
    where series_group in ('inflacao', 'juros', 'cambio', 'credito')
    group by 1, 2
    union all
    select economy_id, 'survey' as source, max(survey_date) as last_date
    from forecast_surveys
    group by 1
)
select e.economy_id, s.source, l.last_date,
       coalesce(l.last_date, date '2016-01-01') as resume_date,
       l.last_date is null as is_backfill
from economies e
cross join sources s
left join last_dates l on l.economy_id = e.economy_id and l.source = s.source
