-- Events whose value at the time differs from their address's last one.
WITH changes AS (
    SELECT * FROM cache_log WHERE deleted OR (lat IS NOT NULL AND lng IS NOT NULL)
),
periods AS (
    SELECT *, lead(ts) OVER (PARTITION BY address ORDER BY ts, seq) AS next_ts FROM changes
)
SELECT event_id, e.address, e.eventtype, c.lat AS old_lat, c.lng AS old_lng, z.lat, z.lng
FROM address_events e
JOIN periods c ON c.address = e.address AND c.ts <= e.ts AND (c.next_ts IS NULL OR e.ts < c.next_ts)
JOIN periods z ON z.address = e.address AND z.next_ts IS NULL
WHERE NOT c.deleted AND NOT z.deleted AND (c.lat <> z.lat OR c.lng <> z.lng)
