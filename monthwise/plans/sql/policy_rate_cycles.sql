-- Cycles of each policy rate: a move opens one when the move before it went the other way.
with points as (
    select *, lag(value) over (partition by series_id order by obs_date) as before
    from observations where indicator = 'meta_selic' and value is not null
),
moves as (select *, value > before as up from points where value <> before),
opening as (
    select *, coalesce(up <> lag(up) over (partition by series_id order by obs_date), true) as opens from moves
),
numbered as (
    select m.*, (select count(*) from opening o where o.series_id = m.series_id and o.opens and o.obs_date <= m.obs_date) as cycle_no
    from moves m
),
cycles as (
    select series_id, cast(cycle_no as int) as cycle_no, min(economy_id) as economy_id, case when bool_and(up) then 'up' else 'down' end as direction,
           min(obs_date) as first_move, max(obs_date) as last_move, count(*) as moves,
           arg_min(before, obs_date) as rate_before, arg_max(value, obs_date) as rate_after
    from numbered group by 1, 2
)
select c.*, b.ipca_12m as inflation_before, a.ipca_12m as inflation_after
from cycles c
left join {{aligned_monthly}} b on b.economy_id = c.economy_id and b.month = date_trunc('month', c.first_move)
left join {{aligned_monthly}} a on a.economy_id = c.economy_id and a.month = date_trunc('month', c.last_move) + interval 12 month
