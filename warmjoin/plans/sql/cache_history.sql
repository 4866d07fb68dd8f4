-- Unbroken periods of one value per address.
WITH changes AS (
    SELECT * FROM cache_log WHERE deleted OR (lat IS NOT NULL AND lng IS NOT NULL)
),
states AS (
    SELECT * FROM changes QUALIFY seq = max(seq) OVER (PARTITION BY address, ts)
),
turns AS (
    SELECT * FROM states
    WINDOW by_time AS (PARTITION BY address ORDER BY ts)
    QUALIFY deleted OR coalesce(lag(deleted) OVER by_time, true)
         OR lat <> lag(lat) OVER by_time OR lng <> lag(lng) OVER by_time
)
SELECT address, ts AS valid_from, lead(ts) OVER (PARTITION BY address ORDER BY ts) AS valid_to,
       lat, lng
FROM turns
QUALIFY NOT deleted
