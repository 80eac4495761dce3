-- Decoded items of every survey page, with the page's run date and filter start.
with typed as (
    select *,
        cast(requested_at as date) as run_date,
        try_cast(regexp_extract(filter, 'Data ge ''(\d{4}-\d{2}-\d{2})''', 1) as date) as filter_start,
        coalesce(case when json_valid(body) then json_type(body) = 'OBJECT'
                      and json_type(body, '$.value') = 'ARRAY' end, false) as good
    from survey_pages
),
items as (
    select request_id, economy_id, page_skip, page_top, attempt, run_date, requested_at, filter_start,
           unnest(generate_series(1, len(arr))) as position, unnest(arr) as item
    from (select *, from_json(json_extract(case when good then body end, '$.value'),
                              '[{"Indicador":"VARCHAR","Data":"VARCHAR","Suavizada":"VARCHAR","baseCalculo":"VARCHAR",
                                 "Mediana":"VARCHAR","Media":"VARCHAR","numeroRespondentes":"VARCHAR"}]') as arr
          from typed where good)
),
rows as (
    select request_id, cast(position as integer) as position, economy_id, page_skip, page_top, attempt, run_date,
           requested_at, filter_start,
           item.Indicador as indicador, item.Data as data_text,
           case when regexp_full_match(item.Data, '\d{4}-\d{2}-\d{2}') then try_cast(item.Data as date) end
               as survey_date,
           item.Suavizada as suavizada, try_cast(item.baseCalculo as integer) as base_calculo,
           try_cast(item.Mediana as double) as median, try_cast(item.Media as double) as mean,
           try_cast(item.numeroRespondentes as integer) as respondents
    from items
    union all
    select request_id, null, economy_id, page_skip, page_top, attempt, run_date, requested_at, filter_start,
           null, null, null, null, null, null, null, null
    from typed where not good
)
select *,
    case when position is null then 'bad_body'
         when survey_date is null then 'no_date'
         when median is null then 'no_median' end as error,
    indicador = 'IPCA' and suavizada = 'N' and base_calculo = 0 and survey_date >= filter_start as canonical
from rows
