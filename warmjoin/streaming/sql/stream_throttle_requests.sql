-- Each key's first request, then the first at least ten minutes after the last passed.
WITH RECURSIVE passes AS (
    SELECT record_key, min(ts) AS ts FROM lookup_requests GROUP BY record_key
    UNION ALL
    SELECT q.record_key, min(q.ts)
    FROM passes p
    JOIN lookup_requests q ON q.record_key = p.record_key AND q.ts >= p.ts + INTERVAL 10 MINUTE
    GROUP BY q.record_key
)
SELECT min(seq) AS seq, ts, record_key
FROM lookup_requests JOIN passes USING (record_key, ts)
GROUP BY ts, record_key
UNION ALL
SELECT seq, ts, record_key FROM lookup_requests WHERE record_key IS NULL
