-- The fit at a point is the highest, over all starts up to it, of the lowest share of correct reads
-- in any range from that start to the point or beyond.
WITH points AS (
    SELECT plate.confidences[1] AS confidence, count(*) AS reviews,
           count(*) FILTER (plate.text = true_text) AS correct
    FROM plate_reviews WHERE true_text IS NOT NULL AND confidence BETWEEN 0 AND 100 GROUP BY ALL
),
ranges AS (
    SELECT low.confidence AS start, high.*,
           sum(high.correct) OVER so_far / sum(high.reviews) OVER so_far AS share
    FROM points AS low JOIN points AS high ON low.confidence <= high.confidence
    WINDOW so_far AS (PARTITION BY low.confidence ORDER BY high.confidence)
)
SELECT confidence, reviews, correct, max(lowest) AS calibrated
FROM (SELECT *, min(share) OVER (PARTITION BY start ORDER BY confidence DESC) AS lowest FROM ranges)
GROUP BY ALL
