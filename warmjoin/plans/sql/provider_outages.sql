-- Runs of bad hours, and the queries each left unanswered.
WITH bad AS (
    SELECT date_trunc('hour', ts) AS begins, date_trunc('hour', ts) + INTERVAL 1 HOUR AS ends
    FROM provider_calls
    GROUP BY 1, 2
    HAVING count(error) >= 2 AND 2 * count(error) > count(*)
),
runs AS (
    SELECT begins AS start_ts,
           (SELECT min(ends) FROM bad
            WHERE ends > b.begins AND ends NOT IN (SELECT begins FROM bad)) AS end_ts
    FROM bad b
    WHERE begins NOT IN (SELECT ends FROM bad)
),
calls AS (
    SELECT *, EXISTS (SELECT 1 FROM provider_calls
                      WHERE query_text = c.query_text AND error IS NULL AND ts > c.ts) AS recovered
    FROM provider_calls c
)
SELECT start_ts, end_ts, count(*) AS calls, count(error) AS failed_calls,
       count(DISTINCT query_text) FILTER (error IS NOT NULL AND NOT recovered) AS unrecovered
FROM runs JOIN calls ON ts >= start_ts AND ts < end_ts
GROUP BY start_ts, end_ts
