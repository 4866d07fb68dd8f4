-- The address in each frame, or why there is none.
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
)
SELECT seq, record_key, address, error FROM requests
