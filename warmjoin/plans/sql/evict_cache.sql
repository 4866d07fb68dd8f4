-- The most recently used half of the entries.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
used AS (
    SELECT c.address, lat, lng, greatest(c.ts, max(e.ts)) AS last_used, count(event_id) AS uses
    FROM cached c LEFT JOIN address_events e ON e.address = c.address
    GROUP BY c.address, lat, lng, c.ts
)
SELECT * FROM used
QUALIFY row_number() OVER (ORDER BY last_used DESC, address) <= ceil(count(*) OVER () / 2)
