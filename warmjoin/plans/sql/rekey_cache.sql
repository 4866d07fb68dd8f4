-- The newest entry of each normalized key.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
keyed AS (
    SELECT *, lower(trim(regexp_replace(address, '[ \x09-\x0D]+', ' ', 'g'), ' ')) AS norm_key
    FROM cached
)
SELECT norm_key, address, ts, lat, lng, count(*) OVER (PARTITION BY norm_key) AS entries,
       EXISTS (SELECT 1 FROM keyed WHERE norm_key = k.norm_key AND (lat <> k.lat OR lng <> k.lng))
           AS conflicting
FROM keyed k
QUALIFY row_number() OVER (PARTITION BY norm_key ORDER BY ts DESC, address) = 1
