-- Misses that are not emitted exactly once when one event is parked per address.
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
SELECT event_id, m.address, eventtype, count(a.seq) AS emissions,
       CASE WHEN NOT is_last THEN 'lost' WHEN count(a.seq) = 0 THEN 'stuck'
            ELSE 'repeated' END AS finding
FROM misses m LEFT JOIN accepted a ON a.address = CASE WHEN is_last THEN m.address END
GROUP BY event_id, m.address, eventtype, is_last
HAVING count(a.seq) <> 1
