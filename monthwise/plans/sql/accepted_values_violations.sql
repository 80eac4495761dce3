-- Forecast-table indicator labels outside the accepted list.
select 'forecast_vs_actual' as table_name, indicator as value, count(*) as occurrences
from {{forecast_vs_actual}}
where indicator is not null and indicator not in ('ipca_12m')
group by 1, 2
union all
select 'forecast_accuracy', indicator, count(*)
from {{forecast_accuracy}}
where indicator is not null and indicator not in ('ipca_12m')
group by 1, 2
