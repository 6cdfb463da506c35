-- Normalised suburb names mapped through the per-market alias table.
with t as (
  select distinct source, city, suburb,
         regexp_replace(lower(strip_accents(suburb)), '^\s+|\s+$', '', 'g') as suburb_norm
  from (
    select 'location' as source, city, suburb from location_snapshots
    union all
    select 'ads' as source, city, suburb from property_ads
  )
), a as (select distinct city, alias, canonical from suburb_aliases)
select t.source, t.city, t.suburb, t.suburb_norm, coalesce(a.canonical, t.suburb_norm) as suburb_canon,
       a.canonical is not null as aliased
from t left join a on t.city = a.city and t.suburb_norm = a.alias
