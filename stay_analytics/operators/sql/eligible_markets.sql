-- Markets with at least 500 listings priced in the 28 days ending 2025-01-20.
with active as (
  select city, count(distinct airbnb_listing_id) as n
  from calendar_prices
  where price is not null
    and cast(timezone('UTC', aquisition_date) as date) > date '2025-01-20' - 28
    and cast(timezone('UTC', aquisition_date) as date) <= date '2025-01-20'
  group by city
)
select c.city, coalesce(a.n, 0) as active_listings, coalesce(a.n, 0) >= 500 as eligible
from (select distinct city from calendar_prices) c left join active a on c.city = a.city
