-- Observations of the series registered in the policy-rate group.
select o.series_id, o.obs_date, o.economy_id, o.indicator, o.value, r.frequency, r.active
from observations o
join series_registry r on r.series_id = o.series_id and r.series_group = 'juros'
