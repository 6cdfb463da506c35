-- Typed listing details; listing_type lower-cased, not trimmed.
select airbnb_listing_id, city, owner_id, lower(listing_type) as listing_type, number_of_bedrooms, max_guests,
       number_of_reviews, star_rating, cleaning_fee, title, description, amenities, scraped_at
from listing_details
