-- A drained series stream leaves exactly the batch load.
select * from {{series_incremental_load}}
