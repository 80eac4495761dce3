-- Newest stored point and load of every active series against 2026-12-15.
with t as (
    select series_id, max(obs_date) as last_obs_date, max(ingested_at) as last_ingested_at
    from observations
    group by 1
)
select r.series_id, r.economy_id, r.indicator, r.frequency, t.last_obs_date,
       cast(date_diff('day', t.last_obs_date, date '2026-12-15') as integer) as days_behind,
       t.last_ingested_at
from series_registry r
left join t on t.series_id = r.series_id
where r.active
