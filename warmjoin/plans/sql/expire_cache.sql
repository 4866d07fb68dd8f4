-- Entries with their state after 30 days.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
)
SELECT address, lat, lng, ts + INTERVAL 30 DAY AS expires_ts,
       CASE WHEN TIMESTAMP '2024-04-01' < expires_ts THEN 'live' ELSE 'expired' END AS state
FROM cached
