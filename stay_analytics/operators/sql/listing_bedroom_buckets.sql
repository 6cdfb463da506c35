-- Bedroom bucket 0-3, or 4 for 4 and more, per details row.
select airbnb_listing_id, city, number_of_bedrooms,
       cast(case when number_of_bedrooms >= 4 then 4 else number_of_bedrooms end as integer) as bedrooms
from listing_details
