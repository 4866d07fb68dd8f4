-- The last record per address of both changelogs, without old deletions.
WITH records AS (
    SELECT 'cache_log' AS log_name, address, seq, ts, eventtype, lat, lng, deleted FROM cache_log
    UNION ALL
    SELECT 'pending_log', address, seq, ts, eventtype, NULL, NULL, false FROM pending_log
)
SELECT * FROM records
QUALIFY seq = max(seq) OVER (PARTITION BY log_name, address)
    AND (NOT deleted OR ts > TIMESTAMP '2024-04-30')
