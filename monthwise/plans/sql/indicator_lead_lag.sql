-- Correlation of each indicator with another one some calendar months later.
with valued as (
    unpivot (select economy_id, month, meta_selic, ipca, usd_brl_mom from {{macro_panel}}) on meta_selic, ipca, usd_brl_mom into name name value value
)
select l.economy_id, l.name as leader, f.name as follower, cast(date_diff('month', l.month, f.month) as int) as lag, count(*) as n_pairs,
       case when min(l.value) < max(l.value) and min(f.value) < max(f.value) then round(corr(l.value, f.value), 6) end as correlation
from valued l
join valued f on f.economy_id = l.economy_id and f.name <> l.name and f.month between l.month and l.month + interval 12 month
group by 1, 2, 3, 4
