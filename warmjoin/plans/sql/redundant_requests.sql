-- Requests per day by whether they were needed.
WITH responses AS (
    SELECT * FROM lookup_responses WHERE lat IS NOT NULL AND lng IS NOT NULL
),
classed AS (
    SELECT ts, CASE
        WHEN record_key IS NULL THEN 'no_key'
        WHEN EXISTS (SELECT 1 FROM responses WHERE address = q.record_key AND ts <= q.ts)
            THEN 'after_answer'
        WHEN row_number() OVER (PARTITION BY record_key ORDER BY ts, seq) > 1 THEN 'asked_again'
        ELSE 'first_time' END AS kind
    FROM lookup_requests q
)
SELECT ts::DATE AS request_day, count(*) AS requests,
       count(*) FILTER (kind = 'no_key') AS no_key,
       count(*) FILTER (kind = 'after_answer') AS after_answer,
       count(*) FILTER (kind = 'asked_again') AS asked_again,
       count(*) FILTER (kind = 'first_time') AS first_time
FROM classed
GROUP BY ALL
