-- Stored points that carry a value.
select series_id, economy_id, indicator, series_group, obs_date, value
from observations
where value is not null
