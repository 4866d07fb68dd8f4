-- One framed request per uncached address, numbered on from the log's end.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
uncached AS (
    SELECT * FROM address_events ANTI JOIN cached USING (address) WHERE address IS NOT NULL
),
wanted AS (
    SELECT address, min(event_id) AS first_id, arg_min(ts, event_id) AS ts,
           [(2 * strlen(address)) >> bits FOR bits IN [0, 7, 14, 21, 28]
            IF bits = 0 OR (2 * strlen(address)) >> bits > 0] AS rests
    FROM uncached
    GROUP BY address
)
SELECT (SELECT coalesce(max(seq), -1) FROM lookup_requests)
           + row_number() OVER (ORDER BY first_id) AS seq,
       ts, address AS record_key,
       '0000000007'
           || array_to_string([printf('%02X', rest % 128 + CASE WHEN rest > 127 THEN 128 ELSE 0 END)
                               FOR rest IN rests], '')
           || hex(address) AS frame_hex
FROM wanted
