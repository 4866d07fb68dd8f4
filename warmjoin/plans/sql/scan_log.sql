-- Each log from its first record of 24 April or later.
WITH records AS (
    SELECT 'cache_log' AS log_name, seq, ts, address AS record_key, address, eventtype, lat, lng
    FROM cache_log WHERE NOT deleted
    UNION ALL
    SELECT 'cache_log', seq, ts, address, NULL, NULL, NULL, NULL FROM cache_log WHERE deleted
    UNION ALL
    SELECT 'address_events', event_id, ts, NULL, address, eventtype, NULL, NULL FROM address_events
    UNION ALL
    SELECT 'lookup_responses', seq, ts, address, address, NULL, lat, lng FROM lookup_responses
    UNION ALL
    SELECT 'pending_log', seq, ts, address, address, eventtype, NULL, NULL FROM pending_log
)
SELECT * FROM records
QUALIFY seq >= min(seq) FILTER (ts >= TIMESTAMP '2024-04-24') OVER (PARTITION BY log_name)
