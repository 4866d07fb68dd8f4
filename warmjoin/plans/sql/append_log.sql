-- The enriched log after the hits have been appended.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
)
SELECT e.*, lat, lng, 'cache' AS via FROM address_events e JOIN cached c ON c.address = e.address
