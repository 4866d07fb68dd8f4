-- The bad records of all raw inputs.
WITH varints AS (
    SELECT *, regexp_extract(hex(frame), '^0000000007(([89A-F].){0,4}[0-7].)', 1) AS varint
    FROM lookup_requests
),
zigzags AS (
    SELECT *, list_sum([(('0x' || substr(varint, 2 * i + 1, 2))::BIGINT % 128) << (7 * i)
                        FOR i IN range(length(varint) // 2)])::BIGINT AS zigzag,
           substr(hex(frame), 11 + length(varint)) AS body
    FROM varints
),
texts AS (
    SELECT *, CASE WHEN zigzag % 2 = 0 AND zigzag <= length(body)
                   THEN try(decode(unhex(substr(body, 1, zigzag)))) END AS address
    FROM zigzags
),
requests AS (
    SELECT seq, ts, record_key, address,
           CASE WHEN coalesce(octet_length(frame), 0) = 0 THEN 'empty'
                WHEN octet_length(frame) < 5 OR hex(frame) NOT LIKE '00%' THEN 'bad_header'
                WHEN hex(frame) NOT LIKE '0000000007%' THEN 'unknown_schema'
                WHEN address IS NULL THEN 'bad_string' END AS error
    FROM texts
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
SELECT 'lookup_requests' AS log_name, seq, ts, error AS reason FROM requests WHERE error IS NOT NULL
UNION ALL
SELECT 'event_lines', line_id, ts, error FROM lines WHERE error IS NOT NULL
UNION ALL
SELECT 'address_events', event_id, ts, 'no_address' FROM address_events WHERE address IS NULL
