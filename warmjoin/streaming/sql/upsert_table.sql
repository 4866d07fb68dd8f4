-- The snapshot after all usable changes.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
changes AS (
    SELECT * FROM cache_log WHERE deleted OR (lat IS NOT NULL AND lng IS NOT NULL)
)
SELECT address, ts, lat, lng, seq
FROM changes
QUALIFY seq = max(seq) OVER (PARTITION BY address) AND NOT deleted
UNION ALL
SELECT address, ts, lat, lng, NULL FROM cached ANTI JOIN changes USING (address)
