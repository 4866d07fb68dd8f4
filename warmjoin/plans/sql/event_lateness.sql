-- Events that lie more than each allowance behind an earlier arrival.
WITH arrivals AS (
    SELECT epoch_us(max(ts) OVER (ORDER BY event_id)) - epoch_us(ts) AS lateness FROM address_events
)
SELECT allowed_seconds, count(lateness) AS late_events,
       count(lateness) / (SELECT nullif(count(*), 0) FROM address_events) AS late_share
FROM (SELECT unnest([0, 60, 3600, 86400, 604800]) AS allowed_seconds)
LEFT JOIN arrivals ON lateness > allowed_seconds::BIGINT * 1000000
GROUP BY allowed_seconds
