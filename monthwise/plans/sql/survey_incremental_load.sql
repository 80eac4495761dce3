-- The stored forecast surveys after loading every accepted economy-run of the landed pages.
select economy_id, indicator, horizon, survey_date, median, mean, respondents, ingested_at from forecast_surveys
union all
select economy_id, indicator, horizon, survey_date, median, mean, respondents, ingested_at from {{_survey_inserts}}
