-- Every contract violation of the counted series payloads.
with d as (select * from {{_counted_series_points}})
select batch_id, cast(position as integer) as position, economy_id, series_group, run_date, error as failure,
       case error when 'bad_date' then raw_date when 'bad_value' then raw_value end as raw_text
from d where error is not null
union all
select batch_id, cast(position as integer), economy_id, series_group, run_date, 'bad_code', null
from d where position is not null and not coalesce(series_id > 0, false)
union all
select batch_id, cast(position as integer), economy_id, series_group, run_date, 'no_indicator', null
from d where position is not null and indicator is null
