-- Events with the cache's coordinates or else the gazetteer's.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
found AS (
    SELECT DISTINCT query_text, lat, lng
    FROM gazetteer g
    WHERE pos = (SELECT min(pos) FROM gazetteer WHERE query_text = g.query_text)
      AND lat IS NOT NULL AND lng IS NOT NULL
),
outcomes AS (
    SELECT e.*, coalesce(c.lat, f.lat) AS lat, coalesce(c.lng, f.lng) AS lng,
           CASE WHEN e.address IS NULL THEN 'quarantined'
                WHEN c.address IS NOT NULL THEN 'cache'
                WHEN f.query_text IS NOT NULL THEN 'lookup'
                ELSE 'pending' END AS outcome
    FROM address_events e
    LEFT JOIN cached c ON c.address = e.address
    LEFT JOIN found f ON f.query_text = e.address || ',Germany'
)
SELECT event_id, address, eventtype, lat, lng, outcome AS via
FROM outcomes
WHERE outcome IN ('cache', 'lookup')
