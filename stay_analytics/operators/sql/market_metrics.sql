-- Weekly gold per market, suburb, bedroom bucket and week, with the run time
-- fixed to 2025-01-27 00:00:00 UTC. RevPAR is the product of the published decimals.
with loc as (
  select airbnb_listing_id, city,
         regexp_replace(lower(strip_accents(suburb)), '^\s+|\s+$', '', 'g') as suburb_norm
  from (
    select *, row_number() over (
      partition by airbnb_listing_id
      order by aquisition_date desc nulls first, ingested_at desc nulls last, suburb asc nulls last,
               city desc) as rn
    from location_snapshots
  ) where rn = 1
), a as (select distinct city, alias, canonical from suburb_aliases),
det as (
  select airbnb_listing_id,
         cast(case when number_of_bedrooms >= 4 then 4 else number_of_bedrooms end as int) as bedrooms
  from (
    select *, row_number() over (
      partition by airbnb_listing_id
      order by scraped_at desc nulls first, number_of_reviews desc nulls last, title asc nulls last) as rn
    from listing_details
  ) where rn = 1
), cut as (
  select loc.airbnb_listing_id, loc.city, coalesce(a.canonical, loc.suburb_norm) as suburb_norm, det.bedrooms
  from loc left join a on loc.city = a.city and loc.suburb_norm = a.alias
  join det on det.airbnb_listing_id = loc.airbnb_listing_id
  where coalesce(a.canonical, loc.suburb_norm) is not null and det.bedrooms is not null
), p as (
  select airbnb_listing_id, city, price, cast(timezone('UTC', aquisition_date) as date) as wave_date
  from calendar_prices where price is not null
), pw as (select *, cast(date_trunc('week', wave_date) as date) as week_start from p),
days as (select city, week_start, wave_date, count(*) as n from pw group by all),
latest as (
  select city, week_start, max(wave_date) as wave_date
  from days d
  where 2 * n >= (select max(n) from days f where f.city = d.city and f.week_start = d.week_start)
  group by city, week_start
),
wave as (select pw.* from pw join latest l using (city, week_start, wave_date)),
bounds as (
  select city, week_start, quantile_cont(price, 0.01) as p01, quantile_cont(price, 0.99) as p99
  from wave group by city, week_start
), trimmed as (
  select w.* from wave w join bounds b using (city, week_start) where w.price between b.p01 and b.p99
), grouped as (
  select t.city, c.suburb_norm, c.bedrooms, t.week_start, count(distinct t.airbnb_listing_id) as n_listings,
         quantile_cont(t.price, 0.25) as q25, quantile_cont(t.price, 0.5) as q50,
         quantile_cont(t.price, 0.75) as q75, max(t.wave_date) as source_wave_date
  from trimmed t join cut c on t.airbnb_listing_id = c.airbnb_listing_id
  group by t.city, c.suburb_norm, c.bedrooms, t.week_start
), pts as (
  select distinct airbnb_listing_id, snapshot_date, number_of_reviews
  from review_snapshots where number_of_reviews is not null
), asofs as (select distinct week_start + 6 as as_of from grouped),
ends as (
  select p.airbnb_listing_id, s.as_of, max(p.snapshot_date) as d from pts p join asofs s on p.snapshot_date <= s.as_of
  group by all
), starts as (
  select p.airbnb_listing_id, s.as_of, max(p.snapshot_date) as d from pts p join asofs s
    on p.snapshot_date <= s.as_of - 30
  group by all
), ends_c as (
  select e.airbnb_listing_id, e.as_of, e.d, max(p.number_of_reviews) as c
  from ends e join pts p on p.airbnb_listing_id = e.airbnb_listing_id and p.snapshot_date = e.d group by all
), starts_c as (
  select s.airbnb_listing_id, s.as_of, max(p.number_of_reviews) as c
  from starts s join pts p on p.airbnb_listing_id = s.airbnb_listing_id and p.snapshot_date = s.d group by all
), occ as (
  select e.airbnb_listing_id, e.as_of,
         least(1.0, greatest(e.c - s.c, 0) * 2.5 * 3 / 30.0) as occupancy
  from ends_c e join starts_c s using (airbnb_listing_id, as_of)
  where e.d > e.as_of - 30
), occ_cut as (
  select c.city, c.suburb_norm, c.bedrooms, o.as_of, avg(o.occupancy) as occupancy_est
  from occ o join cut c using (airbnb_listing_id) group by all
)
select g.city, g.suburb_norm, g.bedrooms, g.week_start, cast(g.n_listings as int) as n_listings,
       adr_median, adr_p25, adr_p75, occupancy_est, round(adr_median * occupancy_est, 2) as revpar_est,
       g.n_listings < 30 as low_sample, g.source_wave_date, timestamp '2025-01-27 00:00:00' as updated_at
from (
  -- Doubles round half up on their shortest printed value.
  select g.*, round(cast(cast(g.q50 as varchar) as decimal(38, 18)), 2) as adr_median,
         round(cast(cast(g.q25 as varchar) as decimal(38, 18)), 2) as adr_p25,
         round(cast(cast(g.q75 as varchar) as decimal(38, 18)), 2) as adr_p75,
         round(cast(cast(o.occupancy_est as varchar) as decimal(38, 18)), 4) as occupancy_est
  from grouped g left join occ_cut o
    on o.city = g.city and o.suburb_norm = g.suburb_norm and o.bedrooms = g.bedrooms and o.as_of = g.week_start + 6
) g
