-- Every event's fate when all misses wait for the first accepted response.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
responses AS (
    SELECT * FROM lookup_responses WHERE lat IS NOT NULL AND lng IS NOT NULL
),
uncached AS (
    SELECT * FROM address_events ANTI JOIN cached USING (address) WHERE address IS NOT NULL
),
accepted AS (
    SELECT *, row_number() OVER by_time AS n, lead(ts) OVER by_time AS next_ts
    FROM responses r
    WHERE ts > (SELECT min(ts) FROM uncached WHERE address = r.address)
    WINDOW by_time AS (PARTITION BY address ORDER BY ts, seq)
),
misses AS (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY ts DESC, event_id DESC) = 1 AS is_last
    FROM uncached e
    WHERE NOT EXISTS (SELECT 1 FROM accepted WHERE address = e.address AND ts <= e.ts)
),
hits AS (
    SELECT e.*, c.lat, c.lng FROM address_events e JOIN cached c ON c.address = e.address
    UNION ALL
    SELECT e.*, a.lat, a.lng
    FROM uncached e
    JOIN accepted a
      ON a.address = e.address AND a.ts <= e.ts AND (a.next_ts IS NULL OR e.ts < a.next_ts)
)
SELECT event_id, address, eventtype, lat, lng, 'cache' AS outcome, ts AS emitted_ts FROM hits
UNION ALL
SELECT event_id, m.address, eventtype, lat, lng,
       CASE WHEN a.ts IS NULL THEN 'pending' ELSE 'lookup' END, a.ts
FROM misses m LEFT JOIN accepted a ON a.address = m.address AND a.n = 1
UNION ALL
SELECT event_id, address, eventtype, NULL, NULL, 'quarantined', NULL
FROM address_events
WHERE address IS NULL
