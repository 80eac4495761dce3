-- Decoded points of the counted series payloads: copies of one batch_id once, and
-- the highest attempt of each series, window and run date.
with counted as (select * from {{_counted_series_batches}}),
typed as (
    select *,
        coalesce(case when http_status = 200 and json_valid(body) then
            json_type(body) = 'ARRAY'
            and coalesce(list_bool_and([json_type(x) = 'OBJECT' for x in json_extract(body, '$[*]')]), true)
            end, false) as good
    from counted
),
items as (
    select batch_id, series_id, economy_id, indicator, series_group, run_date, landed_at,
           unnest(generate_series(1, len(arr))) as position, unnest(arr) as item
    from (select *, from_json(case when good then body end, '[{"data":"VARCHAR","valor":"VARCHAR"}]') as arr
          from typed where good)
),
bad as (
    select batch_id, series_id, economy_id, indicator, series_group, run_date, landed_at,
           cast(null as bigint) as position, null as raw_date, null as raw_value
    from typed where not good
),
raw as (
    select batch_id, series_id, economy_id, indicator, series_group, run_date, landed_at, position,
           item.data as raw_date, item.valor as raw_value
    from items
    union all
    select * from bad
),
parsed as (
    select *,
        case when regexp_full_match(raw_date, '\d{1,2}/\d{1,2}/\d{4}')
             then cast(try_strptime(raw_date, '%d/%m/%Y') as date) end as obs_date,
        case when raw_value is not null and raw_value <> '' and regexp_full_match(raw_value, '-?\d+(\.\d+)?')
             then try_cast(raw_value as decimal(12, 4)) end as value
    from raw
)
select *,
    case when position is null then 'bad_body'
         when obs_date is null then 'bad_date'
         when raw_value is not null and raw_value <> '' and value is null then 'bad_value' end as error
from parsed
