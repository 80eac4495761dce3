-- Typed items of every landed survey page.
select request_id, position, economy_id, page_skip, attempt, indicador, data_text, survey_date, suavizada,
       base_calculo, median, mean, respondents, error
from {{_decoded_survey_items}}
