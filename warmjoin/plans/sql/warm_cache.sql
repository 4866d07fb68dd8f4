-- The cache plus the latest valid import of each other address.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
imports AS (
    SELECT DISTINCT row_id, address, lat AS lat_text, lng AS lng_text,
           CASE WHEN regexp_full_match(lat, number) AND isfinite(try_cast(lat AS DOUBLE))
                THEN lat::DOUBLE END AS lat,
           CASE WHEN regexp_full_match(lng, number) AND isfinite(try_cast(lng AS DOUBLE))
                THEN lng::DOUBLE END AS lng
    FROM (SELECT *, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *' AS number FROM cache_imports)
)
SELECT address, lat, lng, 'cache' AS origin, NULL::BIGINT AS row_id FROM cached
UNION ALL
SELECT address, lat, lng, 'import', row_id
FROM imports ANTI JOIN cached USING (address)
WHERE address IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
QUALIFY row_id = max(row_id) OVER (PARTITION BY address)
