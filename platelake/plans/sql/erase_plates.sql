WITH listed AS (
    SELECT list(DISTINCT translate(upper(replace(plate_text, 'ß', 'SS')), ' -', '')) AS plates
    FROM erasure_requests WHERE translate(plate_text, ' -', '') <> ''
), stored AS (
    -- Each row with its entries, and each entry with the texts by which it can be listed.
    SELECT 'frame_logs' AS table_name, event_time::DATE AS event_date,
           coalesce([[plate.text] FOR plate IN plates], []) AS entries
    FROM frames
    UNION ALL
    SELECT 'frame_logs_v2', event_time::DATE, coalesce([[plate.text] FOR plate IN plates], [])
    FROM newer_frames
    UNION ALL
    SELECT 'lake_' || table_name, event_date, [[plateText, make]]
    FROM stored_rows WHERE table_name IN ('car', 'plate')
), counted AS (
    SELECT table_name, event_date, len(entries) AS had, len([entry FOR entry IN entries
        IF NOT coalesce(list_has_any(plates,
            [translate(upper(replace(text, 'ß', 'SS')), ' -', '') FOR text IN entry]), false)]) AS kept
    FROM stored, listed
)
SELECT table_name, event_date, sum(had)::BIGINT AS entries_before,
       sum(kept)::BIGINT AS entries_after,
       if(table_name LIKE 'lake%', entries_after, count(*)) AS rows_after,
       entries_after < entries_before AS rewritten
FROM counted
GROUP BY table_name, event_date
