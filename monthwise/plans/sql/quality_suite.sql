-- Every data test of the warehouse layers, one summary row per check.
with nn as (select * from {{not_null_violations}}),
uv as (select * from {{unique_violations}}),
unique_keys as (
    select * from (values ('aligned_monthly', 'economy_id,month'), ('macro_panel', 'economy_id,month'),
                          ('trend_moving_averages', 'economy_id,month'), ('indicator_catalog', 'code'),
                          ('indicator_catalog', 'indicator')) as t(table_name, column_name)
),
av as (select * from {{accepted_values_violations}}),
rv as (select * from {{range_violations}})
select table_name, 'not_null' as check_name, column_name, failures from nn
union all
select k.table_name, 'unique', k.column_name, cast(coalesce(sum(u.occurrences), 0) as bigint)
from unique_keys k left join uv u on u.table_name = k.table_name and u.column_name = k.column_name
group by 1, 2, 3
union all
select 'observations', 'compound_unique', 'series_id,obs_date',
       cast(coalesce(sum(occurrences), 0) as bigint) from {{observation_key_duplicates}}
union all
select 'series_staging', 'relationships', 'indicator', count(*) from {{orphan_indicators}}
union all
select t.table_name, 'accepted_values', 'indicator', cast(coalesce(sum(a.occurrences), 0) as bigint)
from (values ('forecast_vs_actual'), ('forecast_accuracy')) as t(table_name)
left join av a on a.table_name = t.table_name
group by 1, 2, 3
union all
select t.table_name, 'between', t.column_name, count(r.table_name)
from (values ('macro_panel', 'meta_selic'), ('forecast_accuracy', 'months_scored')) as t(table_name, column_name)
left join rv r on r.table_name = t.table_name and r.column_name = t.column_name
group by 1, 2, 3
union all
select 'macro_panel', 'negative_policy_rate', 'meta_selic', count(*) from {{negative_policy_rate_months}}
