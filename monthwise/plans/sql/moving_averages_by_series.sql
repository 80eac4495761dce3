-- Trailing 3-, 6- and 12-row moving averages of every series' monthly value.
with s as (
    select series_id, month, economy_id, indicator, monthly_value as value
    from {{monthly_series_summary}}
    where monthly_value is not null
)
select series_id, month, economy_id, indicator, value,
       cast(round(cast(avg(value) over w3 as decimal(38, 9)), 4) as double) as ma3,
       cast(round(cast(avg(value) over w6 as decimal(38, 9)), 4) as double) as ma6,
       cast(round(cast(avg(value) over w12 as decimal(38, 9)), 4) as double) as ma12
from s
window
    w3 as (partition by series_id order by month rows between 2 preceding and current row),
    w6 as (partition by series_id order by month rows between 5 preceding and current row),
    w12 as (partition by series_id order by month rows between 11 preceding and current row)
