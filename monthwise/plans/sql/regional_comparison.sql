-- Each economy's indicators against those of its region in the same month.
with valued as (
    select p.economy_id, p.month, p.indicator, e.region, p.value
    from (unpivot (select economy_id, month, ipca_12m, meta_selic, inadimplencia_pf, spread_medio from {{macro_panel}})
          on ipca_12m, meta_selic, inadimplencia_pf, spread_medio into name indicator value value) p
    join economies e on e.economy_id = p.economy_id and e.region is not null
)
select v.economy_id, v.month, v.indicator, v.region, v.value, count(*) as n_economies, median(o.value) as region_median,
       round(v.value - median(o.value), 6) as gap, 1 + count(*) filter (o.value > v.value) as position
from valued v
join valued o on o.region = v.region and o.month = v.month and o.indicator = v.indicator
group by v.economy_id, v.month, v.indicator, v.region, v.value
