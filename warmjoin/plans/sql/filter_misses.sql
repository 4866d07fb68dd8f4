-- Events whose address is not cached.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
uncached AS (
    SELECT * FROM address_events ANTI JOIN cached USING (address) WHERE address IS NOT NULL
)
SELECT * FROM uncached
