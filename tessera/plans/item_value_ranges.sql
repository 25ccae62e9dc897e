with e as (
  select distinct row_id, item_id, value, value_uom, case when not isnan(value_num) then value_num end as number from chart_events)
select item_id, coalesce(list_sort(list(distinct value_uom) filter (where value_uom is not null)), []) as units,
       count(number) as numeric_values, count(*) filter (where number is null and value is not null) as text_values,
       min(number) as min_value, max(number) as max_value
from e group by item_id
