-- Parked events with their state after seven days.
WITH aged AS (
    SELECT *, CASE WHEN TIMESTAMP '2024-05-01' < ts + INTERVAL 7 DAY THEN 'live'
                   ELSE 'expired' END AS state
    FROM pending_log
)
SELECT *, bool_and(state = 'expired') OVER (PARTITION BY address) AS request_again FROM aged
