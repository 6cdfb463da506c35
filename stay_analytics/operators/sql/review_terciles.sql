-- Nearest-rank 0.33 and 0.66 quantiles of suburbs' rounded mean reviews per market.
with loc as (
  select airbnb_listing_id,
         regexp_replace(lower(strip_accents(suburb)), '^\s+|\s+$', '', 'g') as suburb
  from (
    select *, row_number() over (
      partition by airbnb_listing_id
      order by aquisition_date desc nulls first, ingested_at desc nulls last, suburb asc nulls last) as rn
    from location_snapshots
  ) where rn = 1
), demand as (
  select d.city, l.suburb, ((2 * sum(cast(round((d.number_of_reviews) * 10000000000) as hugeint)) * 10 + count(d.number_of_reviews) * 10000000000) // nullif(2 * count(d.number_of_reviews) * 10000000000, 0)) / 10.0 as avg_reviews
  from listing_details d join loc l on d.airbnb_listing_id = l.airbnb_listing_id
  group by d.city, l.suburb
), ranked as (
  select city, avg_reviews,
         row_number() over (partition by city order by avg_reviews) - 1 as i,
         count(*) over (partition by city) as n
  from demand where avg_reviews is not null
)
select c.city,
       max(case when r.i = floor((r.n - 1) * 0.33 + 0.5) then r.avg_reviews end) as reviews_p33,
       max(case when r.i = floor((r.n - 1) * 0.66 + 0.5) then r.avg_reviews end) as reviews_p66
from (select distinct city from demand) c left join ranked r on c.city = r.city
group by c.city
