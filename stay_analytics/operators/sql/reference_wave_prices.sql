-- Price rows captured on the UTC calendar day 2025-01-20.
select airbnb_listing_id, city, aquisition_date, date '2025-01-20' as wave_date, stay_date, price,
       ingested_at, source_file
from calendar_prices
where cast(timezone('UTC', aquisition_date) as date) = date '2025-01-20'
