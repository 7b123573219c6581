-- The prediction comes from a model, so it is left out.
SELECT review_id,
       if(make_timestamp(epoch_us(reviewed_at)) < '2025-01-01', 'train', 'test') AS split,
       true_body_style
FROM plate_reviews
WHERE true_body_style IS NOT NULL
