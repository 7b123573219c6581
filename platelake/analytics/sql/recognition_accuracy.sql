WITH found AS (
    SELECT source, count(*) AS total, count(*) FILTER (plate_confidence >= 75) AS sure
    FROM detections GROUP BY source
), checked AS (
    SELECT source, count(*) AS reviews, sum(correct)::BIGINT AS correct,
           sum(edits)::BIGINT AS edits,
           avg(correct) FILTER (sure) AS sure_share, avg(correct) FILTER (NOT sure) AS other_share
    FROM (
        SELECT source, coalesce(plate.confidences[1] >= 75, false) AS sure,
               coalesce(plate.text = true_text, false)::INT AS correct,
               -- DuckDB counts edits in bytes, so each distinct character first becomes one byte.
               regexp_extract_all(coalesce(plate.text, ''), '(?s).') AS seen,
               regexp_extract_all(true_text, '(?s).') AS truth,
               list_sort(list_distinct(seen || truth)) AS alphabet,
               levenshtein(
                   array_to_string([''] || [chr(list_position(alphabet, c)) FOR c IN seen], ''),
                   array_to_string([''] || [chr(list_position(alphabet, c)) FOR c IN truth], '')
               ) AS edits
        FROM plate_reviews WHERE true_text IS NOT NULL
    )
    GROUP BY source
)
SELECT source, coalesce(total, 0) AS detections, coalesce(reviews, 0) AS reviews,
       coalesce(correct, 0) AS correct, coalesce(edits, 0) AS character_errors,
       (if(sure = 0, 0, sure * sure_share) + if(sure = total, 0, (total - sure) * other_share))
           / total AS accuracy
FROM found FULL JOIN checked USING (source)
