-- Mean wave price per market, before any join.
select city, avg(price) as global_adr, count(*) as n_rows
from calendar_prices
where cast(timezone('UTC', aquisition_date) as date) = date '2025-01-20'
group by city
