-- The home economy's panel, without the economy column.
select * exclude (economy_id) from {{macro_panel}} where economy_id = 1
