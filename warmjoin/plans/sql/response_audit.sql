-- Each response by its effect.
WITH responses AS (
    SELECT * FROM lookup_responses WHERE lat IS NOT NULL AND lng IS NOT NULL
),
accepted AS (
    SELECT seq, lag(lat) OVER by_time AS last_lat, lag(lng) OVER by_time AS last_lng
    FROM responses r
    WHERE EXISTS (SELECT 1 FROM pending_log WHERE address = r.address AND ts < r.ts)
    WINDOW by_time AS (PARTITION BY address ORDER BY ts, seq)
)
SELECT r.seq, r.address,
       CASE WHEN r.lat IS NULL OR r.lng IS NULL THEN 'incomplete'
            WHEN a.seq IS NULL THEN 'unrequested'
            WHEN last_lat IS NULL THEN 'first'
            WHEN last_lat = r.lat AND last_lng = r.lng THEN 'repeat'
            ELSE 'changed' END AS verdict
FROM lookup_responses r LEFT JOIN accepted a ON a.seq = r.seq
