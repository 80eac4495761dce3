-- Contract violations of the counted survey pages (highest attempt per economy, run and offset).
select request_id, position, economy_id, run_date, error as failure
from {{_counted_survey_items}}
where error in ('bad_body', 'no_date') or (error = 'no_median' and coalesce(canonical, false))
