-- Annualised overnight rate minus the policy-rate target.
select economy_id, month, selic_annualized, meta_selic,
       cast(round(cast(selic_annualized as decimal(38, 2)) - cast(meta_selic as decimal(38, 4)), 2) as double) as gap
from {{aligned_monthly}}
where selic_annualized is not null and meta_selic is not null
