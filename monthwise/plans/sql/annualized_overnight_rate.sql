-- Monthly mean overnight rate and its 252-business-day annualised equivalent.
with m as (
    select economy_id, cast(date_trunc('month', obs_date) as date) as month, avg(value) as mean_daily_rate
    from observations
    where indicator = 'selic_diaria' and value is not null
    group by 1, 2
)
select
    economy_id, month, cast(mean_daily_rate as double) as mean_daily_rate,
    cast(round(cast((pow(1 + cast(mean_daily_rate as double) / 100, 252) - 1) * 100 as decimal(38, 9)), 2)
        as double) as annualized_rate
from m
