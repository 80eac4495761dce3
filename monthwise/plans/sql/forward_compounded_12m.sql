-- Forward 12-row compounded rate of every monthly percent-change series.
with s as (
    select m.series_id, m.month, m.economy_id, m.indicator, m.monthly_value as r
    from {{monthly_series_summary}} m
    join indicator_catalog c on c.indicator = m.indicator and c.unit = '% per month'
),
f as (
    select *, count(r) over w as n, product(1 + r / 100) over w as p
    from s
    window w as (partition by series_id order by month rows between 1 following and 12 following)
)
select series_id, month, economy_id, indicator, r as monthly_rate,
       cast(case when n = 12 then round(cast(100 * (p - 1) as decimal(38, 9)), 2) end as double) as forward_12m
from f
