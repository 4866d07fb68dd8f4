-- Events with the change that was in force at their time.
WITH changes AS (
    SELECT * FROM cache_log WHERE deleted OR (lat IS NOT NULL AND lng IS NOT NULL)
),
periods AS (
    SELECT *, lead(ts) OVER (PARTITION BY address ORDER BY ts, seq) AS next_ts FROM changes
)
SELECT event_id, e.address, e.eventtype, c.seq AS cache_seq, lat, lng
FROM address_events e
LEFT JOIN (SELECT * FROM periods WHERE NOT deleted) c
  ON c.address = e.address AND c.ts <= e.ts AND (c.next_ts IS NULL OR e.ts < c.next_ts)
