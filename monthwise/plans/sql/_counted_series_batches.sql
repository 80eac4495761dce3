-- Counted series payloads: copies of one batch_id once, then the highest attempt of each
-- series, window and run date.
with copies as (
    select * from series_batches
    qualify row_number() over (partition by batch_id order by landed_at) = 1
)
select *, cast(requested_at as date) as run_date from copies
qualify row_number() over (partition by series_id, window_start, window_end, cast(requested_at as date)
                           order by attempt desc, batch_id desc) = 1
