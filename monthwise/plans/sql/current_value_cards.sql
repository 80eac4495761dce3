-- Latest non-null value of every panel indicator and its change on the row before.
with p as (select * from {{macro_panel}}),
long as (
    select economy_id, month, indicator, value
    from p
    unpivot include nulls (value for indicator in (ipca, ipca15, igpm, ipca_12m, meta_selic, selic_annualized,
                                                   usd_brl, eur_brl, inadimplencia_pf, spread_medio))
),
with_prev as (
    select *, lag(value) over (partition by economy_id, indicator order by month) as previous_value
    from long
),
latest as (
    select economy_id, indicator, max(month) as latest_month
    from with_prev
    where value is not null
    group by 1, 2
)
select l.economy_id, l.indicator, l.latest_month, w.value as latest_value, w.previous_value,
       cast(case when w.previous_value <> 0
           then round(cast((w.value - w.previous_value) / w.previous_value * 100 as decimal(38, 9)), 2) end as double)
           as mom_change
from latest l
join with_prev w on w.economy_id = l.economy_id and w.indicator = l.indicator and w.month = l.latest_month
