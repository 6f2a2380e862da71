-- Every review once.
SELECT DISTINCT ON (review_id) * FROM table_reviews
