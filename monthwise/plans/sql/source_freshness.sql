-- Age of the newest load per economy and source at 2026-12-12 12:00.
with sources as (
    select unnest(['inflacao', 'juros', 'cambio', 'credito', 'survey']) as source
),
newest as (
    select economy_id, series_group as source, max(ingested_at) as newest_load
    from observations
    where series_group in ('inflacao', 'juros', 'cambio', 'credito')
    group by 1, 2
    union all
    select economy_id, 'survey' as source, max(ingested_at) as newest_load
    from forecast_surveys
    group by 1
),
aged as (
    select e.economy_id, s.source, n.newest_load,
           epoch_us(timestamp '2026-12-12 12:00:00') - epoch_us(n.newest_load) as age_us
    from economies e
    cross join sources s
    left join newest n on n.economy_id = e.economy_id and n.source = s.source
)
select economy_id, source, newest_load, age_us / 3600000000.0 as age_hours,
       case when newest_load is null or age_us > 72 * 3600000000 then 'error'
            when age_us > 36 * 3600000000 then 'warn'
            else 'pass' end as status
from aged
