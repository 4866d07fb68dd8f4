-- The nearest cached address with the same digits, by comparing all of them.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
uncached AS (
    SELECT * FROM address_events ANTI JOIN cached USING (address) WHERE address IS NOT NULL
),
unknowns AS (
    SELECT DISTINCT address FROM uncached
    WHERE address || ',Germany' NOT IN (SELECT query_text FROM gazetteer)
      AND regexp_matches(address, '[0-9]')
),
pairs AS (
    SELECT u.address, c.address AS suggestion, lat, lng,
           regexp_extract_all(u.address, '(?s).') AS ours,
           regexp_extract_all(c.address, '(?s).') AS theirs,
           list_distinct(ours || theirs) AS alphabet
    FROM unknowns u
    JOIN cached c
      ON regexp_replace(c.address, '[^0-9]', '', 'g') = regexp_replace(u.address, '[^0-9]', '', 'g')
),
measured AS (
    -- DuckDB counts edits in bytes, so each code point is first given a one-byte stand-in.
    SELECT *, levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN ours], ''),
                          array_to_string([chr(list_position(alphabet, c)) FOR c IN theirs], '')
              )::INT AS distance
    FROM pairs
)
SELECT address, suggestion, distance, lat, lng
FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY address ORDER BY distance, suggestion) = 1
