-- Mean price and mean price plus cleaning fee over three nights, per market, suburb and bedrooms.
with loc as (
  select airbnb_listing_id,
         regexp_replace(lower(strip_accents(suburb)), '^\s+|\s+$', '', 'g') as suburb
  from (
    select *, row_number() over (
      partition by airbnb_listing_id
      order by aquisition_date desc nulls first, ingested_at desc nulls last, suburb asc nulls last) as rn
    from location_snapshots
  ) where rn = 1
), wave as (
  select * from calendar_prices
  where cast(timezone('UTC', aquisition_date) as date) = date '2025-01-20' and price is not null
)
select w.city, l.suburb, d.number_of_bedrooms, avg(w.price) as adr,
       avg(w.price + coalesce(d.cleaning_fee, 0) / 3.0) as effective_daily_cost
from wave w
join listing_details d on w.airbnb_listing_id = d.airbnb_listing_id
join loc l on w.airbnb_listing_id = l.airbnb_listing_id
group by 1, 2, 3
