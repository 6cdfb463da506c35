-- Per market, the share of known listings priced in the 2025-01-20 wave.
with known as (select distinct city, airbnb_listing_id from listing_details),
priced as (
  select distinct airbnb_listing_id from calendar_prices
  where cast(timezone('UTC', aquisition_date) as date) = date '2025-01-20'
)
select k.city, count(*) as n_listings, count(p.airbnb_listing_id) as n_priced,
       count(p.airbnb_listing_id) / count(*) as coverage,
       case when count(p.airbnb_listing_id) / count(*) < 0.05 then 'critical'
            when count(p.airbnb_listing_id) / count(*) < 0.15 then 'warning' else 'ok' end as status
from known k left join priced p on k.airbnb_listing_id = p.airbnb_listing_id
group by k.city
