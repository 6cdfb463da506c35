-- Sale adverts usable for build cost.
select listing_id, city,
       regexp_replace(lower(strip_accents(suburb)), '^\s+|\s+$', '', 'g') as suburb_norm,
       cast(trunc(try_cast(bedrooms as decimal(38, 9))) as bigint) as bedrooms,
       usable_area, sale_price, monthly_condo_fee, sale_price / usable_area as price_per_m2
from property_ads
where lower(business_types) = 'venda' and usable_area > 0 and sale_price > 0
