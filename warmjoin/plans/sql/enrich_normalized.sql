-- One round under normalized keys, asking for each key's first spelling.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
found AS (
    SELECT DISTINCT query_text, lat, lng
    FROM gazetteer g
    WHERE pos = (SELECT min(pos) FROM gazetteer WHERE query_text = g.query_text)
      AND lat IS NOT NULL AND lng IS NOT NULL
),
entries AS (
    SELECT lower(trim(regexp_replace(address, '[ \x09-\x0D]+', ' ', 'g'), ' ')) AS norm_key, lat, lng
    FROM cached
    QUALIFY row_number() OVER (PARTITION BY norm_key ORDER BY ts DESC, address) = 1
),
keyed AS (
    SELECT *, lower(trim(regexp_replace(address, '[ \x09-\x0D]+', ' ', 'g'), ' ')) AS norm_key
    FROM address_events
)
SELECT event_id, e.address, e.norm_key, e.eventtype,
       coalesce(c.lat, f.lat) AS lat, coalesce(c.lng, f.lng) AS lng,
       CASE WHEN c.norm_key IS NULL THEN 'lookup' ELSE 'cache' END AS via
FROM (SELECT *, arg_min(address, event_id) OVER (PARTITION BY norm_key) AS asked FROM keyed) e
LEFT JOIN entries c ON c.norm_key = e.norm_key
LEFT JOIN found f ON f.query_text = e.asked || ',Germany'
WHERE coalesce(c.lat, f.lat) IS NOT NULL
