SELECT plate_text, count(*) AS sightings, count(DISTINCT source) AS sources,
       first(color ORDER BY color_votes DESC, color) AS color,
       first(body_style ORDER BY style_votes DESC, body_style) AS body_style,
       first(make ORDER BY make_votes DESC, make) AS make,
       max(color_votes) / nullif(count(color), 0) AS color_agreement,
       max(style_votes) / nullif(count(body_style), 0) AS body_style_agreement,
       max(make_votes) / nullif(count(make), 0) AS make_agreement
FROM (
    SELECT *, count(color) OVER (PARTITION BY plate_text, color) AS color_votes,
           count(body_style) OVER (PARTITION BY plate_text, body_style) AS style_votes,
           count(make) OVER (PARTITION BY plate_text, make) AS make_votes
    FROM sightings
)
GROUP BY plate_text
