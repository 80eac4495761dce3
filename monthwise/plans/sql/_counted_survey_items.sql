-- Decoded items of the counted survey pages: the highest attempt per economy, run and offset.
select * from {{_decoded_survey_items}}
qualify dense_rank() over (partition by economy_id, run_date, page_skip order by attempt desc, request_id desc) = 1
