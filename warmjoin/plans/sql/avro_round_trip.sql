-- The records that have all required fields, unchanged.
SELECT 'cache_log' AS log_name, seq, ts, address, eventtype, lat, lng
FROM cache_log
WHERE NOT deleted AND eventtype IS NOT NULL
UNION ALL
SELECT 'address_events', event_id, ts, address, eventtype, NULL, NULL
FROM address_events
WHERE address IS NOT NULL AND eventtype IS NOT NULL
