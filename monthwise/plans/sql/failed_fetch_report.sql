-- Request windows whose highest attempt in a run did not deliver a JSON array with status 200.
with copies as (
    select *, cast(requested_at as date) as run_date from series_batches
    qualify row_number() over (partition by batch_id order by landed_at) = 1
),
per_window as (
    select series_id, window_start, window_end, run_date,
           max(economy_id) over w as economy_id, max(series_group) over w as series_group,
           count(distinct attempt) over w as attempts,
           http_status as last_status, body as last_body
    from copies
    window w as (partition by series_id, window_start, window_end, run_date)
    qualify row_number() over (partition by series_id, window_start, window_end, run_date
                               order by attempt desc, batch_id desc) = 1
),
kinds as (
    select *,
        case when last_body is null then 'null'
             when json_valid(last_body) then
                 case json_type(last_body) when 'ARRAY' then 'array'
                      when 'OBJECT' then 'error_object'
                      else case when ltrim(last_body) like '<%' then 'html' else 'truncated' end end
             when ltrim(last_body) like '<%' then 'html'
             else 'truncated' end as kind
    from per_window
)
select series_id, window_start, window_end, run_date, economy_id, series_group, cast(attempts as integer) as attempts,
       last_status, kind as last_body_kind
from kinds
where not (last_status = 200 and kind = 'array')
