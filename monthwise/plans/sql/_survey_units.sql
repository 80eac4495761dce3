-- Survey economy-runs with a counted page: accepted or not, and kept items sent.
with d as (select * from {{_counted_survey_items}}),
rejected as (
    select distinct economy_id, run_date from d
    where error in ('bad_body', 'no_date') or (error = 'no_median' and coalesce(canonical, false))
),
kept as (select economy_id, run_date, count(*) as n from d where error is null and canonical group by 1, 2)
select u.economy_id, u.run_date, r.economy_id is null as accepted,
       case when r.economy_id is null then coalesce(k.n, 0) else 0 end as rows_sent
from (select distinct economy_id, run_date from d) u
left join rejected r on r.economy_id = u.economy_id and r.run_date = u.run_date
left join kept k on k.economy_id = u.economy_id and k.run_date = u.run_date
