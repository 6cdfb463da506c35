-- Typed host snapshots; superhost true only for 'true' in any case.
select owner_id, case when is_superhost is null then null else lower(is_superhost) = 'true' end as is_superhost,
       host_snapshot_date, listings_count, ingested_at
from host_snapshots
