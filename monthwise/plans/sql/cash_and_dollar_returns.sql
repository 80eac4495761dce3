-- Yearly returns in cash and dollars, from the points of the 12 months that end with each row's month.
with rows_wanted as (select economy_id, month, ipca_12m from {{aligned_monthly}}),
cash as (
    select r.economy_id, r.month,
           case when count(distinct date_trunc('month', o.obs_date)) = 12 then (product(1 + cast(o.value as double) / 100) - 1) * 100 end as x
    from rows_wanted r
    join observations o on o.economy_id = r.economy_id and o.indicator = 'selic_diaria' and o.value is not null
        and o.obs_date >= r.month - interval 11 month and o.obs_date < r.month + interval 1 month
    group by 1, 2
),
dollar as (
    select economy_id, date_trunc('month', obs_date) as month, avg(cast(value as double)) as rate
    from observations where indicator = 'usd_brl' and value is not null group by 1, 2
),
returns as (
    select r.economy_id, r.month, c.x as cash, case when b.rate <> 0 then (d.rate / b.rate - 1) * 100 end as dollar, r.ipca_12m,
           case when r.ipca_12m > -100 then 1 + r.ipca_12m / 100 end as prices
    from rows_wanted r
    left join cash c on c.economy_id = r.economy_id and c.month = r.month
    left join dollar d on d.economy_id = r.economy_id and d.month = r.month
    left join dollar b on b.economy_id = r.economy_id and b.month = r.month - interval 12 month
)
select economy_id, month,
       cast(round(cast(cash as decimal(38, 9)), 4) as double) as cash_12m,
       cast(round(cast(dollar as decimal(38, 9)), 4) as double) as dollar_12m,
       ipca_12m as inflation_12m,
       cast(round(cast(((1 + cash / 100) / prices - 1) * 100 as decimal(38, 9)), 4) as double) as real_cash_12m,
       cast(round(cast(((1 + dollar / 100) / prices - 1) * 100 as decimal(38, 9)), 4) as double) as real_dollar_12m
from returns
