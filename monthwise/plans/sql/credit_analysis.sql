-- Delinquency beside spread and policy rate.
select economy_id, month, inadimplencia_pf, spread_medio, meta_selic
from {{macro_panel}}
where inadimplencia_pf is not null or spread_medio is not null
