-- Latest location snapshot per listing with its normalised suburb.
select airbnb_listing_id, city, suburb,
       regexp_replace(lower(strip_accents(suburb)), '^\s+|\s+$', '', 'g') as suburb_norm,
       latitude, longitude, aquisition_date, ingested_at
from (
  select *, row_number() over (
    partition by airbnb_listing_id
    order by aquisition_date desc nulls first, ingested_at desc nulls last, suburb asc nulls last,
             city desc, latitude desc, longitude desc) as rn
  from location_snapshots
) where rn = 1
