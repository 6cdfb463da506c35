-- Per market and bedrooms, unweighted mean of the type-level rounded ADRs.
with wave as (
  select * from calendar_prices
  where cast(timezone('UTC', aquisition_date) as date) = date '2025-01-20'
), t as (
  select w.city, lower(d.listing_type) as listing_type, d.number_of_bedrooms, ((2 * sum(cast(round((w.price) * 10000000000) as hugeint)) * 1 + count(w.price) * 10000000000) // nullif(2 * count(w.price) * 10000000000, 0)) / 1.0 as adr_brl
  from wave w join listing_details d on w.airbnb_listing_id = d.airbnb_listing_id
  group by 1, 2, 3
)
select city, number_of_bedrooms, avg(adr_brl) as adr_brl from t group by 1, 2
