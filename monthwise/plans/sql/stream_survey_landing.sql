-- A drained survey stream leaves exactly the batch load.
select * from {{survey_incremental_load}}
