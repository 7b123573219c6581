SELECT source, count(*) AS frames, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
       list(delay ORDER BY delay)[ceil(count(*) * 0.5)::BIGINT] AS median_delay,
       list(delay ORDER BY delay)[ceil(count(*) * 0.95)::BIGINT] AS p95_delay,
       max(delay) AS max_delay
FROM (
    SELECT source, floor((epoch_us(received_at) - epoch_us(event_time)) / 1e6)::BIGINT AS delay
    FROM frames WHERE event_time IS NOT NULL
)
GROUP BY source
