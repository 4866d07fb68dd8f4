-- Each response with the last event parked before it.
WITH responses AS (
    SELECT * FROM lookup_responses WHERE lat IS NOT NULL AND lng IS NOT NULL
)
SELECT r.seq AS response_seq, p.seq AS pending_seq, r.address, eventtype, lat, lng
FROM responses r JOIN pending_log p ON p.address = r.address AND p.ts < r.ts
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY p.ts DESC, p.seq DESC) = 1
