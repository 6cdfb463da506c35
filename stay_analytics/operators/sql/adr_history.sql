-- Weekly median ADR per market over the 12 weeks ending with the week of 2025-01-20.
with p as (
  select *, cast(timezone('UTC', aquisition_date) as date) as wave_date
  from calendar_prices where price is not null
), w as (
  select *, cast(date_trunc('week', wave_date) as date) as week_start from p
  where wave_date <= date '2025-01-20' and wave_date >= date '2025-01-20' - 77
), latest as (select city, week_start, max(wave_date) as wave_date from w group by city, week_start)
select w.city, w.week_start, w.wave_date, count(*) as n_rows, median(w.price) as median_adr
from w join latest l on w.city = l.city and w.week_start = l.week_start and w.wave_date = l.wave_date
group by w.city, w.week_start, w.wave_date
