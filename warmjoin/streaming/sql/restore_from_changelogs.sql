-- The state of one uninterrupted service at the handover, and what it emits from then on.
WITH events AS (
    SELECT *, ts < TIMESTAMP '2024-04-21' AS is_early FROM address_events WHERE address IS NOT NULL
),
accepted AS (
    SELECT *, ts < TIMESTAMP '2024-04-21' AS is_early FROM lookup_responses r
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND ts > (SELECT min(ts) FROM events WHERE address = r.address)
),
probed AS (
    SELECT e.*, a.lat, a.lng
    FROM events e
    ASOF LEFT JOIN (SELECT DISTINCT ON (address, ts) * FROM accepted ORDER BY seq DESC) a USING (address, ts)
),
misses AS (
    SELECT * EXCLUDE (lat, lng) FROM probed WHERE lat IS NULL
)
SELECT 'cache' AS log_name, NULL::BIGINT AS event_id, address, NULL::VARCHAR AS eventtype, lat, lng
FROM (SELECT DISTINCT ON (address) * FROM accepted WHERE is_early ORDER BY ts DESC, seq DESC)
UNION ALL
SELECT 'pending', event_id, address, eventtype, NULL, NULL
FROM (SELECT DISTINCT ON (address) * FROM misses WHERE is_early ORDER BY ts DESC, event_id DESC)
UNION ALL
SELECT 'enriched', event_id, address, eventtype, lat, lng FROM probed WHERE lat IS NOT NULL AND NOT is_early
UNION ALL
SELECT 'enriched', event_id, address, eventtype, lat, lng
FROM (SELECT DISTINCT ON (address) * FROM misses ORDER BY ts DESC, event_id DESC) JOIN accepted a USING (address)
WHERE NOT a.is_early
