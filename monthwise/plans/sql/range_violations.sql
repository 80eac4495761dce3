-- Mart values outside their inclusive ranges.
select 'macro_panel' as table_name, economy_id, month as period, 'meta_selic' as column_name,
       meta_selic as value
from {{macro_panel}}
where meta_selic is not null and not (meta_selic between 0 and 100)
union all
select 'forecast_accuracy', economy_id, make_date(year, 1, 1), 'months_scored', cast(months_scored as double)
from {{forecast_accuracy}}
where months_scored is not null and not (months_scored between 1 and 12)
