-- Lookups per lifetime, following each address from one expiry to the next.
WITH RECURSIVE stamps AS (
    SELECT unnest([1, 24, 168, 720]) AS ttl_hours, address, min(ts) AS ts
    FROM address_events
    WHERE address IS NOT NULL
    GROUP BY address
    UNION ALL
    SELECT ttl_hours, e.address, min(e.ts)
    FROM stamps s
    JOIN address_events e ON e.address = s.address AND e.ts >= s.ts + to_hours(ttl_hours)
    GROUP BY ttl_hours, e.address
)
SELECT ttl_hours, count(ts) AS lookups,
       (SELECT count(address) FROM address_events) - count(ts) AS hits,
       1 - count(ts) / (SELECT nullif(count(address), 0) FROM address_events) AS hit_ratio
FROM (SELECT unnest([1, 24, 168, 720]) AS ttl_hours) LEFT JOIN stamps USING (ttl_hours)
GROUP BY ttl_hours
