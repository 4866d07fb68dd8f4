-- Parked events without a later response.
WITH responses AS (
    SELECT * FROM lookup_responses WHERE lat IS NOT NULL AND lng IS NOT NULL
),
stuck AS (
    SELECT * FROM pending_log p
    WHERE NOT EXISTS (SELECT 1 FROM responses WHERE address = p.address AND ts > p.ts)
)
SELECT * FROM stuck
