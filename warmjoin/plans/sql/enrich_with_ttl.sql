-- Entries last seven days; the first event after that makes the next one.
WITH RECURSIVE cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
found AS (
    SELECT DISTINCT query_text, lat, lng
    FROM gazetteer g
    WHERE pos = (SELECT min(pos) FROM gazetteer WHERE query_text = g.query_text)
      AND lat IS NOT NULL AND lng IS NOT NULL
),
covered AS (
    SELECT e.*, c.lat, c.lng, c.ts AS entry_ts
    FROM address_events e JOIN cached c ON c.address = e.address AND e.ts < c.ts + INTERVAL 7 DAY
),
uncovered AS (
    SELECT * FROM address_events ANTI JOIN covered USING (event_id) WHERE address IS NOT NULL
),
stamps AS (
    SELECT address, min(ts) AS ts FROM uncovered GROUP BY address
    UNION ALL
    SELECT e.address, min(e.ts)
    FROM stamps s JOIN uncovered e ON e.address = s.address AND e.ts >= s.ts + INTERVAL 7 DAY
    GROUP BY e.address
)
SELECT event_id, address, eventtype, lat, lng, 'cache' AS via, entry_ts FROM covered
UNION ALL
SELECT e.event_id, e.address, e.eventtype, f.lat, f.lng,
       CASE WHEN f.lat IS NULL THEN 'failed'
            WHEN row_number() OVER (PARTITION BY e.address, s.ts ORDER BY e.ts, event_id) = 1
            THEN 'lookup' ELSE 'cache' END,
       CASE WHEN f.lat IS NOT NULL THEN s.ts END
FROM uncovered e
JOIN stamps s ON s.address = e.address AND e.ts >= s.ts AND e.ts < s.ts + INTERVAL 7 DAY
LEFT JOIN found f ON f.query_text = e.address || ',Germany'
