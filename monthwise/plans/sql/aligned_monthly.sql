-- Aligned monthly table per economy; reporting date 2026-12-15, ten-year retention.
with staged as (
    select economy_id, indicator, obs_date, value
    from observations
    where value is not null
),
wide as (
    select
        economy_id,
        cast(date_trunc('month', obs_date) as date) as month,
        avg(value) filter (where indicator = 'ipca') as ipca,
        avg(value) filter (where indicator = 'ipca15') as ipca15,
        avg(value) filter (where indicator = 'igpm') as igpm,
        avg(value) filter (where indicator = 'selic_diaria') as selic_diaria,
        arg_max(value, obs_date) filter (where indicator = 'meta_selic') as meta_selic,
        avg(value) filter (where indicator = 'usd_brl') as usd_brl,
        avg(value) filter (where indicator = 'eur_brl') as eur_brl,
        arg_max(value, obs_date) filter (where indicator = 'inadimplencia_pf') as inadimplencia_pf,
        arg_max(value, obs_date) filter (where indicator = 'spread_medio') as spread_medio
    from staged
    group by 1, 2
),
framed as (
    select
        *,
        count(ipca) over w_back as n_trailing,
        product(1 + cast(ipca as double) / 100) over w_back as p_trailing,
        count(ipca) over w_ahead as n_forward,
        product(1 + cast(ipca as double) / 100) over w_ahead as p_forward
    from wide
    window
        w_back as (partition by economy_id order by month rows between 11 preceding and current row),
        w_ahead as (partition by economy_id order by month rows between 1 following and 12 following)
)
select
    economy_id,
    month,
    cast(ipca as double) as ipca,
    cast(ipca15 as double) as ipca15,
    cast(igpm as double) as igpm,
    cast(case when n_trailing = 12 then round(cast(100 * (p_trailing - 1) as decimal(38, 9)), 2) end as double)
        as ipca_12m,
    cast(case when n_forward = 12 then round(cast(100 * (p_forward - 1) as decimal(38, 9)), 2) end as double)
        as ipca_12m_fwd,
    cast(meta_selic as double) as meta_selic,
    cast(selic_diaria as double) as selic_diaria,
    cast(round(cast((pow(1 + cast(selic_diaria as double) / 100, 252) - 1) * 100 as decimal(38, 9)), 2) as double)
        as selic_annualized,
    cast(usd_brl as double) as usd_brl,
    cast(eur_brl as double) as eur_brl,
    cast(inadimplencia_pf as double) as inadimplencia_pf,
    cast(spread_medio as double) as spread_medio
from framed
where month >= date '2016-12-15'
