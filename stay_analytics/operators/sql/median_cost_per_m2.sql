-- Median sale price per m2 of valid sale adverts per market and suburb.
select city, regexp_replace(lower(strip_accents(suburb)), '^\s+|\s+$', '', 'g') as suburb,
       count(*) as n_listings, median(sale_price / usable_area) as median_price_per_m2_brl
from property_ads
where lower(business_types) = 'venda' and usable_area > 0 and sale_price > 0
group by 1, 2
