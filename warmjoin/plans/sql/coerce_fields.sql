-- Imported rows with numbers in place of texts.
WITH imports AS (
    SELECT DISTINCT row_id, address, lat AS lat_text, lng AS lng_text,
           CASE WHEN regexp_full_match(lat, number) AND isfinite(try_cast(lat AS DOUBLE))
                THEN lat::DOUBLE END AS lat,
           CASE WHEN regexp_full_match(lng, number) AND isfinite(try_cast(lng AS DOUBLE))
                THEN lng::DOUBLE END AS lng
    FROM (SELECT *, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *' AS number FROM cache_imports)
)
SELECT row_id, address, lat, lng,
       (lat_text IS NOT NULL AND lat IS NULL) OR (lng_text IS NOT NULL AND lng IS NULL) AS failed
FROM imports
