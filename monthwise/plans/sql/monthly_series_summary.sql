-- Monthly mean, last value and point count of every series.
with m as (
    select
        series_id,
        cast(date_trunc('month', obs_date) as date) as month,
        max(economy_id) as economy_id,
        max(indicator) as indicator,
        count(*) as n_points,
        avg(value) as mean_value,
        max(obs_date) as last_date,
        arg_max(value, obs_date) as last_value
    from observations
    where value is not null
    group by 1, 2
)
select
    m.series_id, m.month, m.economy_id, m.indicator, m.n_points,
    cast(m.mean_value as double) as mean_value,
    m.last_date,
    cast(m.last_value as double) as last_value,
    cast(case c.monthly_rule when 'mean' then m.mean_value when 'last' then m.last_value end as double)
        as monthly_value
from m
left join indicator_catalog c on c.indicator = m.indicator
