-- Price rows of each market's latest UTC capture day.
with p as (
  select *, cast(timezone('UTC', aquisition_date) as date) as wave_date from calendar_prices
), latest as (
  select city, max(wave_date) as wave_date from p group by city
)
select p.airbnb_listing_id, p.city, cast(date_trunc('week', p.wave_date) as date) as week_start, p.wave_date,
       p.aquisition_date, p.stay_date, p.price
from p join latest l on p.city = l.city and p.wave_date = l.wave_date
