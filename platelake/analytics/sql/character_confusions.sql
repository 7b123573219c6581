WITH texts AS (
    SELECT review_id, regexp_extract_all(true_text, '(?s).') AS truth,
           regexp_extract_all(coalesce(plate.text, ''), '(?s).') AS seen,
           greatest(len(truth), len(seen)) AS longer
    FROM plate_reviews WHERE true_text IS NOT NULL
), alignments AS (
    SELECT review_id, gap, list_zip(
        truth[:gap] || list_resize([]::VARCHAR[], longer - len(truth), '') || truth[gap + 1:],
        seen[:gap] || list_resize([]::VARCHAR[], longer - len(seen), '') || seen[gap + 1:]) AS pairs
    FROM (SELECT *, unnest(range(least(len(truth), len(seen)) + 1)) AS gap FROM texts)
), best AS (
    SELECT first(pairs ORDER BY len([p FOR p IN pairs IF p[1] <> p[2]]), gap) AS pairs
    FROM alignments GROUP BY review_id
)
SELECT pair[1] AS true_character, pair[2] AS read_character, count(*) AS confusions,
       (sum(count(*)) OVER (PARTITION BY true_character))::BIGINT AS occurrences,
       confusions / occurrences AS rate
FROM (SELECT unnest(pairs) AS pair FROM best)
GROUP BY true_character, read_character
QUALIFY true_character <> read_character
