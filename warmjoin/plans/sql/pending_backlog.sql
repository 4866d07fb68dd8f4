-- Events parked, released and waiting in each hour.
WITH responses AS (
    SELECT * FROM lookup_responses WHERE lat IS NOT NULL AND lng IS NOT NULL
),
waits AS (
    SELECT date_trunc('hour', ts) AS came,
           (SELECT date_trunc('hour', min(ts)) FROM responses
            WHERE address = p.address AND ts > p.ts) AS went
    FROM pending_log p
),
hours AS (
    SELECT unnest(generate_series(min(came), max(greatest(came, went)), INTERVAL 1 HOUR))
               AS hour_start
    FROM waits
)
SELECT hour_start,
       (SELECT count(*) FROM waits WHERE came = hour_start) AS parked,
       (SELECT count(*) FROM waits WHERE went = hour_start) AS released,
       (SELECT count(*) FROM waits
        WHERE came <= hour_start AND (went IS NULL OR went > hour_start)) AS backlog
FROM hours
