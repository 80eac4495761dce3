-- Key values occurring more than once in tables with a unique key.
select 'aligned_monthly' as table_name, 'economy_id,month' as column_name,
       cast(economy_id as varchar) || '|' || cast(month as varchar) as key_text, count(*) as occurrences
from {{aligned_monthly}} where economy_id is not null and month is not null group by economy_id, month
having count(*) > 1
union all
select 'macro_panel', 'economy_id,month', cast(economy_id as varchar) || '|' || cast(month as varchar), count(*)
from {{macro_panel}} where economy_id is not null and month is not null group by economy_id, month
having count(*) > 1
union all
select 'trend_moving_averages', 'economy_id,month', cast(economy_id as varchar) || '|' || cast(month as varchar),
       count(*)
from {{trend_moving_averages}} where economy_id is not null and month is not null group by economy_id, month
having count(*) > 1
union all
select 'indicator_catalog', 'code', cast(code as varchar), count(*)
from indicator_catalog where code is not null group by code having count(*) > 1
union all
select 'indicator_catalog', 'indicator', indicator, count(*)
from indicator_catalog where indicator is not null group by indicator having count(*) > 1
