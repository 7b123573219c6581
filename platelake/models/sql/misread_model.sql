-- The probability comes from a model, so it is left out.
SELECT review_id,
       if(make_timestamp(epoch_us(reviewed_at)) < '2025-01-01', 'train', 'test') AS split,
       plate.text IS DISTINCT FROM true_text AS misread
FROM plate_reviews
WHERE true_text IS NOT NULL
