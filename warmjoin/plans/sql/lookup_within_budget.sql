-- The queue, served day by day.
WITH RECURSIVE cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
uncached AS (
    SELECT * FROM address_events ANTI JOIN cached USING (address) WHERE address IS NOT NULL
),
queue AS (
    SELECT address, min(ts) AS first_ts, row_number() OVER (ORDER BY min(ts), address) AS place
    FROM uncached
    GROUP BY address
),
days AS (
    SELECT min(first_ts)::DATE - 1 AS today, 0::BIGINT AS served, count(*) AS total FROM queue
    UNION ALL
    SELECT today + 1,
           least(served + ceil(total / 30)::BIGINT,
                 (SELECT count(*) FROM queue WHERE first_ts::DATE <= today + 1)),
           total
    FROM days
    WHERE served < total
)
SELECT address, first_ts, min(today) AS lookup_day, (min(today) - first_ts::DATE)::INT AS wait_days
FROM queue JOIN days ON served >= place
GROUP BY address, first_ts
