-- Span, counts and months covered of every registered series.
with t as (
    select series_id, min(obs_date) as first_date, max(obs_date) as last_date, count(*) as n_rows,
           count(*) filter (where value is null) as n_null,
           count(distinct date_trunc('month', obs_date)) filter (where value is not null) as n_months
    from observations
    group by 1
)
select r.series_id, r.economy_id, r.indicator, r.active, t.first_date, t.last_date,
       coalesce(t.n_rows, 0) as n_rows, coalesce(t.n_null, 0) as n_null, coalesce(t.n_months, 0) as n_months
from series_registry r
left join t on t.series_id = r.series_id
