-- The outcome of every fed line.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
found AS (
    SELECT DISTINCT query_text, lat, lng
    FROM gazetteer g
    WHERE pos = (SELECT min(pos) FROM gazetteer WHERE query_text = g.query_text)
      AND lat IS NOT NULL AND lng IS NOT NULL
),
lines AS (
    SELECT *, CASE WHEN error IS NULL THEN line ->> '$.address' END AS address,
           CASE WHEN error IS NULL THEN line ->> '$.eventtype' END AS eventtype
    FROM (
        SELECT *, CASE
            WHEN line IS NULL OR regexp_full_match(line, '[ \t\r\n]*') THEN 'empty'
            WHEN NOT json_valid(line) THEN 'malformed'
            WHEN json_type(line) <> 'OBJECT' THEN 'malformed'
            -- DuckDB's parser lets trailing commas, NaN and Infinity pass.
            WHEN regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'),
                                '(?i),\s*[}\]]|nan|inf') THEN 'malformed'
            WHEN coalesce(json_type(line, '$.address'), 'NULL') = 'NULL'
              OR coalesce(json_type(line, '$.eventtype'), 'NULL') = 'NULL' THEN 'missing_field'
            WHEN json_type(line, '$.address') <> 'VARCHAR'
              OR json_type(line, '$.eventtype') <> 'VARCHAR' THEN 'wrong_type' END AS error
        FROM event_lines
    )
)
SELECT line_id, e.address, e.eventtype, coalesce(c.lat, f.lat) AS lat, coalesce(c.lng, f.lng) AS lng,
       CASE WHEN error IS NOT NULL THEN 'quarantined'
            WHEN c.address IS NOT NULL THEN 'cache'
            WHEN f.query_text IS NOT NULL THEN 'lookup'
            ELSE 'pending' END AS outcome
FROM lines e
LEFT JOIN cached c ON c.address = e.address
LEFT JOIN found f ON f.query_text = e.address || ',Germany'
