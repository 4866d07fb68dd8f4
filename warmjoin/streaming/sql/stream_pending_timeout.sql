-- Each parked event, released within the hour or expired.
WITH responses AS (
    SELECT * FROM lookup_responses WHERE lat IS NOT NULL AND lng IS NOT NULL
),
settled AS (
    SELECT p.*, coalesce(r.ts, p.ts + INTERVAL 1 HOUR) AS done_ts, lat, lng
    FROM pending_log p
    LEFT JOIN responses r ON r.address = p.address AND r.ts > p.ts AND r.ts < p.ts + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY r.ts, r.seq) = 1
)
SELECT seq, address, eventtype, CASE WHEN lat IS NULL THEN 'expired' ELSE 'released' END AS outcome,
       done_ts, lat, lng,
       NOT EXISTS (SELECT 1 FROM settled
                   WHERE address = s.address AND done_ts > s.ts
                     AND (ts < s.ts OR (ts = s.ts AND seq < s.seq))) AS requested
FROM settled s
