-- Normalised suburb key per source, city and raw suburb text.
select source, city, suburb,
       regexp_replace(lower(strip_accents(suburb)), '^\s+|\s+$', '', 'g') as suburb_norm,
       count(*) as n_rows
from (
  select 'location' as source, city, suburb from location_snapshots
  union all
  select 'ads' as source, city, suburb from property_ads
) group by source, city, suburb
