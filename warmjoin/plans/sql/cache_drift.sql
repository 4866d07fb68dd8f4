-- Entries that are impossible, unknown to the gazetteer or over 100 metres from it.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
found AS (
    SELECT DISTINCT query_text, lat, lng
    FROM gazetteer g
    WHERE pos = (SELECT min(pos) FROM gazetteer WHERE query_text = g.query_text)
      AND lat IS NOT NULL AND lng IS NOT NULL
),
measured AS (
    SELECT address, c.lat, c.lng, abs(c.lat) <= 90 AND abs(c.lng) <= 180 AS possible,
           CASE WHEN possible AND abs(f.lat) <= 90 AND abs(f.lng) <= 180
                THEN 2 * 6371000 * asin(sqrt(least(1,
                    pow(sin(radians(f.lat - c.lat) / 2), 2)
                    + cos(radians(c.lat)) * cos(radians(f.lat))
                      * pow(sin(radians(f.lng - c.lng) / 2), 2)))) END AS distance_m
    FROM cached c LEFT JOIN found f ON f.query_text = c.address || ',Germany'
)
SELECT address, lat, lng,
       CASE WHEN NOT possible THEN 'impossible' WHEN distance_m IS NULL THEN 'unknown'
            ELSE 'moved' END AS finding,
       distance_m
FROM measured
WHERE distance_m IS NULL OR distance_m > 100
