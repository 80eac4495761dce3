-- The latest 24 panel rows of each economy.
with ranked as (
    select *, row_number() over (partition by economy_id order by month desc) as rank_recent
    from {{macro_panel}}
)
select economy_id, month, cast(rank_recent as integer) as rank_recent, ipca, ipca_12m, meta_selic,
       selic_annualized, usd_brl, ipca_mom, usd_brl_mom
from ranked
where rank_recent <= 24
