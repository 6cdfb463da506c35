-- Price rows captured in the 28 days ending 2025-01-20 (UTC days).
select airbnb_listing_id, city, aquisition_date, cast(timezone('UTC', aquisition_date) as date) as wave_date,
       stay_date, price
from calendar_prices
where cast(timezone('UTC', aquisition_date) as date) > date '2025-01-20' - 28
  and cast(timezone('UTC', aquisition_date) as date) <= date '2025-01-20'
