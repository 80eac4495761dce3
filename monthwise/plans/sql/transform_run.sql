-- Row count of each model and the violating rows its data tests found.
with suite as (select * from {{quality_suite}}),
models as (
    select 'aligned_monthly' as model, count(*) as rows from {{aligned_monthly}}
    union all select 'forecast_vs_actual', count(*) from {{forecast_vs_actual}}
    union all select 'macro_panel', count(*) from {{macro_panel}}
    union all select 'trend_moving_averages', count(*) from {{trend_moving_averages}}
    union all select 'forecast_accuracy', count(*) from {{forecast_accuracy}}
)
select m.model, m.rows, cast(coalesce(sum(s.failures), 0) as bigint) as failures
from models m left join suite s on s.table_name = m.model
group by 1, 2
