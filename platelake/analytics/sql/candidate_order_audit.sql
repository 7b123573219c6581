WITH lists AS (
    SELECT unnest(['bodyStyle', 'color', 'country', 'makeModelYear']) AS attribute,
           unnest([[{label: c.name, value: c.confidence} FOR c IN plate.car.bodyStyle],
                   [{label: c.name, value: c.confidence} FOR c IN plate.car.color],
                   [{label: c.name, value: c.confidence} FOR c IN plate.country],
                   [{label: c.make, value: c.confidence} FOR c IN plate.car.makeModelYear]])
               AS items
    FROM detections
),
ranked AS (
    SELECT *, [c.value FOR c IN items] AS scores, list_position(scores, list_max(scores)) AS best
    FROM lists WHERE items[1].value IS NOT NULL
)
SELECT attribute, items[1].label AS first_label, items[best].label AS best_label, count(*) AS lists,
       count(*) FILTER (best > 1) AS overtaken, avg(scores[best] - scores[1]) AS mean_gain
FROM ranked
GROUP BY ALL
