-- Pearson correlation of policy-rate target and spread per economy.
with p as (
    select economy_id, meta_selic as x, spread_medio as y
    from {{macro_panel}}
    where meta_selic is not null and spread_medio is not null
),
s as (
    select economy_id, count(*) as n_pairs, covar_samp(x, y) as c, stddev_samp(x) as sx, stddev_samp(y) as sy
    from p
    group by 1
)
select economy_id, n_pairs,
       case when n_pairs >= 2 and sx > 0 and sy > 0 then greatest(-1.0, least(1.0, c / (sx * sy))) end as correlation
from s
