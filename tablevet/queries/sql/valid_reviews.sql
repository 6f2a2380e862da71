-- The reviews that fit the review schema.
-- uses: validate_reviews
SELECT * FROM reviews WHERE review_id IN (SELECT review_id FROM validate_reviews WHERE is_valid)
