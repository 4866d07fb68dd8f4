-- Unanswered events with the result of a new lookup.
WITH responses AS (
    SELECT * FROM lookup_responses WHERE lat IS NOT NULL AND lng IS NOT NULL
),
stuck AS (
    SELECT * FROM pending_log p
    WHERE NOT EXISTS (SELECT 1 FROM responses WHERE address = p.address AND ts > p.ts)
),
found AS (
    SELECT DISTINCT query_text, lat, lng
    FROM gazetteer g
    WHERE pos = (SELECT min(pos) FROM gazetteer WHERE query_text = g.query_text)
      AND lat IS NOT NULL AND lng IS NOT NULL
)
SELECT seq, address, eventtype, lat, lng,
       CASE WHEN lat IS NULL THEN 'failed' ELSE 'released' END AS outcome
FROM stuck LEFT JOIN found ON query_text = address || ',Germany'
