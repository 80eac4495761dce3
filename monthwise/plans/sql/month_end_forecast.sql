-- Closing forecast of every month per economy, indicator and horizon.
select
    economy_id, indicator, horizon,
    cast(date_trunc('month', survey_date) as date) as month,
    max(survey_date) as last_survey_date,
    cast(arg_max(median, survey_date) as double) as forecast,
    count(*) as surveys_in_month
from forecast_surveys
where median is not null
group by 1, 2, 3, 4
