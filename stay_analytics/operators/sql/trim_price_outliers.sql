-- Non-null prices within their market's interpolated 1st-99th percentile band.
with b as (
  select city, quantile_cont(price, 0.01) as p01, quantile_cont(price, 0.99) as p99
  from calendar_prices where price is not null group by city
)
select c.airbnb_listing_id, c.city, c.aquisition_date, c.stay_date, c.price, b.p01, b.p99
from calendar_prices c join b on c.city = b.city
where c.price is not null and c.price between b.p01 and b.p99
