-- Months without a staged point inside each daily or monthly series' span.
with staged as (
    select o.series_id, o.economy_id, o.indicator, cast(date_trunc('month', o.obs_date) as date) as month
    from observations o
    join indicator_catalog c on c.indicator = o.indicator and c.frequency in ('daily', 'monthly')
    where o.value is not null
),
spans as (
    select series_id, max(economy_id) as economy_id, max(indicator) as indicator,
           min(month) as first_month, max(month) as last_month
    from staged
    group by 1
),
calendar as (
    select series_id, economy_id, indicator,
           cast(unnest(generate_series(first_month, last_month, interval 1 month)) as date) as gap_month
    from spans
)
select c.series_id, c.gap_month, c.economy_id, c.indicator
from calendar c
where not exists (select 1 from staged s where s.series_id = c.series_id and s.month = c.gap_month)
