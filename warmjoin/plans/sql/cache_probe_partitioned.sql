-- Events against the snapshot with all changes applied.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
changes AS (
    SELECT * FROM cache_log WHERE deleted OR (lat IS NOT NULL AND lng IS NOT NULL)
),
entries AS (
    SELECT * FROM (
        SELECT address, seq, lat, lng, deleted FROM changes
        UNION ALL
        SELECT address, NULL, lat, lng, false FROM cached
    )
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY seq DESC NULLS LAST) = 1
)
SELECT event_id, e.address, e.eventtype, lat, lng, c.address IS NOT NULL AS hit
FROM address_events e LEFT JOIN entries c ON c.address = e.address AND NOT c.deleted
