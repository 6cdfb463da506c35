-- Monthly median price per market and suburb (stay month) against the market's
-- median over the 12 stay months ending with that month.
with loc as (
  select airbnb_listing_id, city,
         regexp_replace(lower(strip_accents(suburb)), '^\s+|\s+$', '', 'g') as suburb_norm
  from (
    select *, row_number() over (
      partition by airbnb_listing_id
      order by aquisition_date desc nulls first, ingested_at desc nulls last, suburb asc nulls last) as rn
    from location_snapshots
  ) where rn = 1
), a as (select distinct city, alias, canonical from suburb_aliases),
canon as (
  select loc.airbnb_listing_id, coalesce(a.canonical, loc.suburb_norm) as suburb_norm
  from loc left join a on loc.city = a.city and loc.suburb_norm = a.alias
), p as (
  select airbnb_listing_id, city, cast(date_trunc('month', stay_date) as date) as month, price
  from calendar_prices where price is not null
), s as (
  select p.city, c.suburb_norm, p.month, count(distinct p.airbnb_listing_id) as n_listings,
         count(*) as n_rows, median(p.price) as month_median_adr
  from p join canon c on p.airbnb_listing_id = c.airbnb_listing_id
  where c.suburb_norm is not null
  group by p.city, c.suburb_norm, p.month
), t as (
  select s.city, s.month, median(p.price) as trailing_median_adr, count(distinct p.month) as trailing_months
  from (select distinct city, month from s) s
  join p on p.city = s.city and p.month <= s.month and p.month > s.month - interval 12 month
  group by s.city, s.month
)
select s.city, s.suburb_norm, s.month, s.n_listings, s.n_rows, s.month_median_adr, t.trailing_median_adr,
       t.trailing_months, t.trailing_months = 12 as full_year,
       round(s.month_median_adr / t.trailing_median_adr, 4) as seasonality_index
from s join t on s.city = t.city and s.month = t.month
