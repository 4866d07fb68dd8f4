-- Fresh entries as they are, and all others as the gazetteer has them.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
found AS (
    SELECT DISTINCT query_text, lat, lng
    FROM gazetteer g
    WHERE pos = (SELECT min(pos) FROM gazetteer WHERE query_text = g.query_text)
      AND lat IS NOT NULL AND lng IS NOT NULL
),
fresh AS (
    SELECT * FROM cached WHERE ts + INTERVAL 30 DAY > TIMESTAMP '2024-04-01'
)
SELECT address, 'kept' AS action, ts, lat, lng FROM fresh
UNION ALL
SELECT c.address,
       CASE WHEN f.lat IS NULL THEN 'removed'
            WHEN f.lat = c.lat AND f.lng = c.lng THEN 'confirmed'
            ELSE 'updated' END,
       CASE WHEN f.lat IS NOT NULL THEN TIMESTAMP '2024-04-01' END, f.lat, f.lng
FROM (SELECT * FROM cache_snapshot ANTI JOIN fresh USING (address)) c
LEFT JOIN found f ON f.query_text = c.address || ',Germany'
