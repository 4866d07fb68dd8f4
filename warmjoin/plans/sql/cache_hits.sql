-- Events whose address is cached.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
)
SELECT e.*, lat, lng FROM address_events e JOIN cached c ON c.address = e.address
