-- Each event against the last row that set its address, and each miss against the next response that counts.
WITH events AS (
    SELECT * FROM address_events WHERE address IS NOT NULL
),
outside AS (
    SELECT address, TIMESTAMP '0001-01-01' AS ts, 0 AS side, 0 AS seq, ts AS set_ts, lat, lng
    FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
    UNION ALL
    SELECT address, ts, 0, seq, CASE WHEN NOT deleted THEN ts END, lat, lng
    FROM cache_log WHERE deleted OR (lat IS NOT NULL AND lng IS NOT NULL)
),
first_misses AS (
    SELECT e.address, min(e.ts) AS ts
    FROM events e
    ASOF LEFT JOIN (SELECT DISTINCT ON (address, ts) * FROM outside ORDER BY seq DESC) s USING (address, ts)
    WHERE (e.ts < s.set_ts + INTERVAL 72 HOUR) IS NOT TRUE
    GROUP BY ALL
),
accepted AS (
    SELECT address, r.ts, 1 AS side, seq, r.ts AS set_ts, lat, lng
    FROM lookup_responses r JOIN first_misses m USING (address)
    WHERE r.ts > m.ts AND lat IS NOT NULL AND lng IS NOT NULL
),
settings AS (
    SELECT DISTINCT ON (address, ts) * FROM (FROM outside UNION ALL FROM accepted) ORDER BY side DESC, seq DESC
),
probed AS (
    SELECT e.*, s.lat, s.lng, (e.ts < s.set_ts + INTERVAL 72 HOUR) IS TRUE AS hit
    FROM events e ASOF LEFT JOIN settings s USING (address, ts)
)
SELECT event_id, e.address, eventtype, if(hit, e.lat, a.lat) AS lat, if(hit, e.lng, a.lng) AS lng,
       CASE WHEN hit THEN 'cache' WHEN a.seq IS NULL THEN 'pending' ELSE 'lookup' END AS outcome
FROM probed e
ASOF LEFT JOIN (SELECT DISTINCT ON (address, ts) * FROM accepted ORDER BY seq) a
  ON e.address = a.address AND e.ts < a.ts
