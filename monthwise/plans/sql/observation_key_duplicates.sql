-- Stored keys that occur more than once.
select series_id, obs_date, count(*) as occurrences
from observations
where series_id is not null and obs_date is not null
group by 1, 2
having count(*) > 1
