-- Typed property adverts; bedroom text parsed to its whole part.
select listing_id, city, suburb, business_types, unit_types,
       cast(trunc(try_cast(bedrooms as decimal(38, 9))) as bigint) as bedrooms,
       usable_area, sale_price, monthly_condo_fee, rental_price, published_at, description
from property_ads
