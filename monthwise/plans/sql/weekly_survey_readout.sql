-- Weekly survey medians; a streak of weeks is followed back one week at a time.
with recursive weekly as (
    select economy_id, indicator, horizon, cast(date_trunc('week', survey_date) as date) as week, arg_max(median, survey_date) as median
    from forecast_surveys where median is not null group by 1, 2, 3, 4
),
directed as (
    select w.*, b.median as week_ago, m.median as four_weeks_ago,
           case when w.median > b.median then 'up' when w.median < b.median then 'down' when w.median = b.median then 'stable' end as direction
    from weekly w
    left join weekly b on b.economy_id = w.economy_id and b.indicator = w.indicator and b.horizon = w.horizon and b.week = w.week - 7
    left join weekly m on m.economy_id = w.economy_id and m.indicator = w.indicator and m.horizon = w.horizon and m.week = w.week - 28
),
held as (
    select d.economy_id, d.indicator, d.horizon, d.week, d.direction, 1 as weeks
    from directed d
    left join directed b on b.economy_id = d.economy_id and b.indicator = d.indicator and b.horizon = d.horizon and b.week = d.week - 7
        and b.direction = d.direction
    where d.direction is not null and b.week is null
    union all
    select d.economy_id, d.indicator, d.horizon, d.week, d.direction, h.weeks + 1
    from held h
    join directed d on d.economy_id = h.economy_id and d.indicator = h.indicator and d.horizon = h.horizon and d.week = h.week + 7
        and d.direction = h.direction
)
select d.*, cast(coalesce(h.weeks, 0) as int) as weeks_held
from directed d
left join held h on h.economy_id = d.economy_id and h.indicator = d.indicator and h.horizon = d.horizon and h.week = d.week
