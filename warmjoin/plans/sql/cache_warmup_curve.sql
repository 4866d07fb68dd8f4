-- Events, addresses and first sightings per day.
WITH days AS (
    SELECT ts::DATE AS event_day, count(*) AS events, count(DISTINCT address) AS addresses,
           count(DISTINCT address) FILTER (ts = first_ts) AS new_addresses
    FROM (SELECT *, min(ts) OVER (PARTITION BY address) AS first_ts FROM address_events)
    WHERE address IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(new_addresses) OVER (ORDER BY event_day))::BIGINT AS cache_entries,
       1 - new_addresses / events AS best_hit_ratio
FROM days
