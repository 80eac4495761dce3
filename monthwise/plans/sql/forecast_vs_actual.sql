-- Month-end 12-month inflation forecast against the forward 12-month outcome.
with staged as (
    select economy_id, survey_date, median
    from forecast_surveys
    where indicator = 'ipca' and horizon = '12m' and median is not null
),
month_end as (
    select economy_id, cast(date_trunc('month', survey_date) as date) as month,
           arg_max(median, survey_date) as forecast
    from staged
    group by 1, 2
),
a as (select economy_id, month, ipca_12m_fwd from {{aligned_monthly}})
select
    m.economy_id,
    m.month,
    'ipca_12m' as indicator,
    cast(m.forecast as double) as forecast,
    a.ipca_12m_fwd as actual,
    cast(round(cast(a.ipca_12m_fwd as decimal(38, 9)) - m.forecast, 2) as double) as error,
    cast(case when m.forecast <> 0 and a.ipca_12m_fwd is not null
        then round(cast((a.ipca_12m_fwd - cast(m.forecast as double)) / cast(m.forecast as double) * 100
            as decimal(38, 9)), 2) end as double) as error_pct
from month_end m
left join a on a.economy_id = m.economy_id and a.month = m.month
