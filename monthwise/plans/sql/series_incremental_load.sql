-- The stored observations after loading every accepted unit of the landed payloads.
select series_id, economy_id, indicator, series_group, obs_date, value, ingested_at from observations
union all
select series_id, economy_id, indicator, series_group, obs_date, value, ingested_at from {{_series_inserts}}
