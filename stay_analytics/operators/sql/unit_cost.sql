-- Build cost of one 2- or 3-bedroom unit per sale-cost cell (70 and 95 m2, 65% of value).
with cells as (
  select city, regexp_replace(lower(strip_accents(suburb)), '^\s+|\s+$', '', 'g') as suburb,
         cast(trunc(try_cast(bedrooms as decimal(38, 9))) as bigint) as bedrooms,
         ((2 * sum(cast(round((sale_price / usable_area) * 10000000000) as hugeint)) * 1 + count(sale_price / usable_area) * 10000000000) // nullif(2 * count(sale_price / usable_area) * 10000000000, 0)) / 1.0 as avg_price_per_m2_brl
  from property_ads
  where lower(business_types) = 'venda' and usable_area > 0 and sale_price > 0
  group by 1, 2, 3
  having count(*) >= 5
)
select city, suburb, bedrooms, case bedrooms when 2 then 70.0 else 95.0 end as target_area_m2,
       avg_price_per_m2_brl * (case bedrooms when 2 then 70.0 else 95.0 end) * 0.65 as unit_cost_brl
from cells where bedrooms in (2, 3)
