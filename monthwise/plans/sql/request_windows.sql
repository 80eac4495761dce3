-- Request windows of at most 3,651 days from each active series' resume date to 2026-12-15.
with resume as (select * from {{resume_dates}}),
ranges as (
    select r.series_id, r.economy_id, r.series_group, d.resume_date as s, date '2026-12-15' as e
    from series_registry r
    join resume d on d.economy_id = r.economy_id and d.source = r.series_group
    where r.active and d.resume_date <= date '2026-12-15'
),
k as (
    select *, unnest(range(0, cast(floor(date_diff('day', s, e) / 3651) as bigint) + 1)) as k
    from ranges
)
select series_id, economy_id, series_group, cast(k + 1 as integer) as window_no,
       cast(s + cast(k * 3651 as integer) as date) as window_start,
       least(cast(s + cast(k * 3651 + 3650 as integer) as date), e) as window_end
from k
