-- Every fed line as a record or an error.
WITH lines AS (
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
SELECT line_id, ts, address, eventtype, error FROM lines
