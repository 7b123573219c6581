WITH judged AS (
    SELECT source, frame_id IS NULL AS lacks_id, event_time IS NULL AS lacks_time,
           event_time > received_at + INTERVAL 1 HOUR AS is_ahead,
           len([p FOR p IN plates IF coalesce(p.text, '') = '']) > 0 AS lacks_text,
           len([p FOR p IN plates IF coalesce(len(p.warpedBox), 0) < 6]) > 0 AS is_short,
           len([p FOR p IN plates IF len([c FOR c IN p.confidences IF c < 0 OR c > 100]) > 0]) > 0
               AS is_out_of_range
    FROM frames
)
SELECT source, count(*) AS frames, count(*) FILTER (lacks_id) AS no_frame_id,
       count(*) FILTER (lacks_time) AS no_time, count(*) FILTER (is_ahead) AS future_time,
       count(*) FILTER (lacks_text) AS no_text, count(*) FILTER (is_short) AS short_box,
       count(*) FILTER (is_out_of_range) AS bad_confidence,
       count(*) - count(*) FILTER (
           lacks_id OR lacks_time OR is_ahead OR lacks_text OR is_short OR is_out_of_range
       ) AS clean
FROM judged
GROUP BY source
