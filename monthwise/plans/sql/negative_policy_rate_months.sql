-- Panel months with a negative policy-rate target.
select economy_id, month, meta_selic from {{macro_panel}} where meta_selic < 0
