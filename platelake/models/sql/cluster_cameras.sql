-- The cluster and the distance come from a model, so they are left out.
SELECT source, count(*) AS frames FROM frames WHERE event_time IS NOT NULL GROUP BY source
