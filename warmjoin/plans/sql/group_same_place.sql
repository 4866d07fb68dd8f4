-- The transitive closure of shared spellings and shared coordinates.
WITH RECURSIVE cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
keyed AS (
    SELECT *, lower(trim(regexp_replace(address, '[ \x09-\x0D]+', ' ', 'g'), ' ')) AS norm_key
    FROM cached
),
links AS (
    SELECT a.address, b.address AS other FROM keyed a JOIN keyed b USING (norm_key)
    UNION ALL
    SELECT a.address, b.address
    FROM keyed a JOIN keyed b ON a.lat = b.lat AND a.lng = b.lng
    WHERE a.lat <> 0 OR a.lng <> 0
),
reach AS (
    SELECT address, address AS other FROM keyed
    UNION
    SELECT r.address, l.other FROM reach r JOIN links l ON l.address = r.other
)
SELECT address, min(other) AS canonical_address, count(*) AS group_size FROM reach GROUP BY address
