-- The latest 12 scored forecast months of each economy.
with ranked as (
    select *, row_number() over (partition by economy_id order by month desc) as rank_recent
    from {{forecast_vs_actual}}
    where actual is not null
)
select economy_id, month, cast(rank_recent as integer) as rank_recent, forecast, actual, error, error_pct
from ranked
where rank_recent <= 12
