-- Staged points whose indicator is not in the indicator dimension.
select o.series_id, o.obs_date, o.economy_id, o.indicator
from observations o
where o.value is not null and o.indicator is not null
  and not exists (select 1 from indicator_catalog c where c.indicator = o.indicator)
