-- Each address's entry and its one parked event.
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
)
SELECT m.address, a.lat, a.lng, event_id AS parked_event_id, eventtype AS parked_eventtype,
       (SELECT count(*) FROM misses WHERE address = m.address) AS requests,
       coalesce(a.n, 0) AS releases
FROM misses m LEFT JOIN accepted a ON a.address = m.address AND a.next_ts IS NULL
WHERE is_last
UNION ALL
SELECT address, lat, lng, NULL, NULL, 0, 0 FROM cached
