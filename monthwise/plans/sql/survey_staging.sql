-- Stored 12-month inflation forecasts with a known median.
select economy_id, indicator, horizon, survey_date, median as forecast
from forecast_surveys
where indicator = 'ipca' and horizon = '12m' and median is not null
