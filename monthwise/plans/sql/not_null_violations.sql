-- NULL counts of every declared non-null column across the layers.
with staging as (select * from observations where value is not null),
survey as (
    select survey_date, median as forecast from forecast_surveys
    where indicator = 'ipca' and horizon = '12m' and median is not null
),
aligned as (select economy_id, month from {{aligned_monthly}}),
panel as (select economy_id, month from {{macro_panel}}),
trend as (select economy_id, month from {{trend_moving_averages}}),
scored as (select month, indicator from {{forecast_vs_actual}}),
accuracy as (select year, indicator from {{forecast_accuracy}})
select 'observations' as table_name, 'series_id' as column_name, count(*) filter (where series_id is null) as failures
from observations
union all select 'observations', 'indicator', count(*) filter (where indicator is null) from observations
union all select 'observations', 'obs_date', count(*) filter (where obs_date is null) from observations
union all select 'forecast_surveys', 'indicator', count(*) filter (where indicator is null) from forecast_surveys
union all select 'forecast_surveys', 'survey_date', count(*) filter (where survey_date is null) from forecast_surveys
union all select 'forecast_surveys', 'median', count(*) filter (where median is null) from forecast_surveys
union all select 'series_staging', 'indicator', count(*) filter (where indicator is null) from staging
union all select 'series_staging', 'obs_date', count(*) filter (where obs_date is null) from staging
union all select 'series_staging', 'value', count(*) filter (where value is null) from staging
union all select 'survey_staging', 'survey_date', count(*) filter (where survey_date is null) from survey
union all select 'survey_staging', 'forecast', count(*) filter (where forecast is null) from survey
union all select 'aligned_monthly', 'economy_id', count(*) filter (where economy_id is null) from aligned
union all select 'aligned_monthly', 'month', count(*) filter (where month is null) from aligned
union all select 'macro_panel', 'economy_id', count(*) filter (where economy_id is null) from panel
union all select 'macro_panel', 'month', count(*) filter (where month is null) from panel
union all select 'trend_moving_averages', 'economy_id', count(*) filter (where economy_id is null) from trend
union all select 'trend_moving_averages', 'month', count(*) filter (where month is null) from trend
union all select 'forecast_vs_actual', 'month', count(*) filter (where month is null) from scored
union all select 'forecast_vs_actual', 'indicator', count(*) filter (where indicator is null) from scored
union all select 'forecast_accuracy', 'year', count(*) filter (where year is null) from accuracy
union all select 'forecast_accuracy', 'indicator', count(*) filter (where indicator is null) from accuracy
