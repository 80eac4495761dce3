-- Canonical answers of every landed survey page.
select request_id, position, economy_id, survey_date, median, mean, respondents
from {{_decoded_survey_items}}
where error is null and canonical
