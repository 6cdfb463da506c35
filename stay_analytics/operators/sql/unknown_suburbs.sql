-- Canonical suburb names missing from their market's list, with row counts.
with t as (
  select source, city, regexp_replace(lower(strip_accents(suburb)), '^\s+|\s+$', '', 'g') as suburb_norm
  from (
    select 'location' as source, city, suburb from location_snapshots
    union all
    select 'ads' as source, city, suburb from property_ads
  )
), a as (select distinct city, alias, canonical from suburb_aliases),
c as (
  select t.source, t.city, coalesce(a.canonical, t.suburb_norm) as suburb_canon
  from t left join a on t.city = a.city and t.suburb_norm = a.alias
)
select source, city, suburb_canon, count(*) as n_rows
from c
where suburb_canon is not null
  and not exists (select 1 from market_suburbs m where m.city = c.city and m.suburb_norm = c.suburb_canon)
group by source, city, suburb_canon
