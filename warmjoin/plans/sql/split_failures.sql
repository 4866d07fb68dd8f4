-- The status of each call.
WITH replies AS (
    SELECT *, results[1].geometry.location.lat AS lat, results[1].geometry.location.lng AS lng
    FROM provider_calls
)
SELECT call_id, query_text,
       CASE WHEN error IS NOT NULL THEN 'error'
            WHEN coalesce(len(results), 0) = 0 THEN 'not_found'
            WHEN lat IS NULL OR lng IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status,
       error
FROM replies
