-- Completeness of each economy's survey page chain per run.
with counted as (
    select *, cast(requested_at as date) as run_date,
           case when json_valid(body) and json_type(body) = 'OBJECT' and json_type(body, '$.value') = 'ARRAY'
                then json_array_length(body, '$.value') end as n_items
    from survey_pages
    qualify row_number() over (partition by economy_id, cast(requested_at as date), page_skip
                               order by attempt desc, request_id desc) = 1
),
chains as (
    select economy_id, run_date, count(*) as pages, coalesce(sum(n_items), 0) as items, max(page_skip) as last_skip,
           min(page_skip) as first_skip, count(*) filter (where n_items is null) as bad_pages,
           count(*) filter (where page_top <= 0 or page_skip % page_top <> 0) as off_grid,
           max(page_top) as top, min(page_top) as min_top,
           arg_max(n_items, page_skip) as last_items, arg_max(page_top, page_skip) as last_top,
           count(*) filter (where n_items is distinct from page_top) as short_pages
    from counted
    group by 1, 2
)
select economy_id, run_date, pages, cast(items as bigint) as items, last_skip,
       coalesce(first_skip = 0 and bad_pages = 0 and off_grid = 0 and top = min_top
                and pages = last_skip / top + 1 and last_items < last_top and short_pages = 1, false) as complete
from chains
