-- Every event as a hit or a miss.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
)
SELECT event_id, e.address, e.eventtype, lat, lng, c.address IS NOT NULL AS hit
FROM address_events e LEFT JOIN cached c ON c.address = e.address
