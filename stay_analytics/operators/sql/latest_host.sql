-- Latest host snapshot per owner, superhost text parsed to boolean.
select owner_id,
       case when is_superhost is null then null else lower(is_superhost) = 'true' end as is_superhost,
       host_snapshot_date, listings_count, ingested_at
from (
  select *, row_number() over (
    partition by owner_id
    order by host_snapshot_date desc nulls first, ingested_at desc nulls last,
             listings_count desc nulls last, is_superhost asc nulls last) as rn
  from host_snapshots
) where rn = 1
