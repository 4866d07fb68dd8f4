-- Each query's last attempt: at most the third, and none after a final reply.
WITH replies AS (
    SELECT *, results[1].geometry.location.lat AS lat, results[1].geometry.location.lng AS lng
    FROM provider_calls
),
tries AS (
    SELECT *, (row_number() OVER (PARTITION BY query_text ORDER BY call_id))::INT AS attempts,
           CASE WHEN error = 'denied' THEN 'denied'
                WHEN error IS NOT NULL THEN 'gave_up'
                WHEN lat IS NOT NULL AND lng IS NOT NULL THEN 'ok'
                ELSE 'not_found' END AS status
    FROM replies
)
SELECT query_text, attempts, call_id, status,
       CASE WHEN status = 'ok' THEN lat END AS lat, CASE WHEN status = 'ok' THEN lng END AS lng
FROM tries t
WHERE attempts <= 3
  AND NOT EXISTS (SELECT 1 FROM tries
                  WHERE query_text = t.query_text AND attempts < t.attempts AND status <> 'gave_up')
QUALIFY attempts = max(attempts) OVER (PARTITION BY query_text)
