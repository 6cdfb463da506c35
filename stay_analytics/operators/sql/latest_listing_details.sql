-- Latest details scrape per listing with its review delta to the earliest scrape.
with ranked as (
  select *,
         row_number() over (partition by airbnb_listing_id
                            order by scraped_at desc nulls first, number_of_reviews desc nulls last,
                                     title asc nulls last) as rn_last,
         row_number() over (partition by airbnb_listing_id
                            order by scraped_at asc nulls last, number_of_reviews asc nulls last) as rn_first
  from listing_details
)
select l.airbnb_listing_id, l.city, l.owner_id, lower(l.listing_type) as listing_type, l.number_of_bedrooms,
       l.number_of_reviews, l.star_rating, l.cleaning_fee, l.scraped_at,
       l.number_of_reviews - f.number_of_reviews as number_of_reviews_delta
from ranked l join ranked f on l.airbnb_listing_id = f.airbnb_listing_id
where l.rn_last = 1 and f.rn_first = 1
