-- Hits, misses and events without an address per hour.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
hours AS (
    SELECT date_trunc('hour', e.ts) AS hour_start, count(c.address) AS hits,
           count(e.address) - count(c.address) AS misses, count(*) - count(e.address) AS invalid
    FROM address_events e LEFT JOIN cached c ON c.address = e.address
    GROUP BY ALL
)
SELECT *, hits / nullif(hits + misses, 0) AS hit_ratio FROM hours
