-- Requests without a response in the next 15 minutes.
WITH responses AS (
    SELECT * FROM lookup_responses WHERE lat IS NOT NULL AND lng IS NOT NULL
)
SELECT seq, ts, record_key, ts + INTERVAL 15 MINUTE AS due_ts
FROM lookup_requests q
WHERE record_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM responses
                  WHERE address = q.record_key AND ts > q.ts AND ts <= q.ts + INTERVAL 15 MINUTE)
