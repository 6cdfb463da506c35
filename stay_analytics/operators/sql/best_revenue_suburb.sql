-- Per market, the reliable named suburb with the highest rounded wave ADR.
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
  where cast(timezone('UTC', aquisition_date) as date) = date '2025-01-20'
), rev as (
  select w.city, l.suburb, count(distinct w.airbnb_listing_id) as n_listings_priced,
         ((2 * sum(cast(round((w.price) * 10000000000) as hugeint)) * 1 + count(w.price) * 10000000000) // nullif(2 * count(w.price) * 10000000000, 0)) / 1.0 as adr_brl
  from wave w join loc l on w.airbnb_listing_id = l.airbnb_listing_id
  group by w.city, l.suburb
)
select city, suburb, adr_brl, n_listings_priced from (
  select *, row_number() over (partition by city order by adr_brl desc, n_listings_priced desc, suburb) as rn
  from rev where n_listings_priced >= 10 and suburb is not null and adr_brl is not null
) where rn = 1
