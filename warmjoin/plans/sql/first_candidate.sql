-- The first location of each reply that has candidates.
WITH replies AS (
    SELECT *, results[1].geometry.location.lat AS lat, results[1].geometry.location.lng AS lng
    FROM provider_calls
)
SELECT call_id, regexp_replace(query_text, ',Germany$', '') AS address,
       len(results)::INT AS candidates, lat, lng
FROM replies
WHERE error IS NULL AND len(results) > 0
