-- The last record of each address, unless it is a deletion.
SELECT address, seq, ts, eventtype, lat, lng
FROM cache_log
WHERE seq IN (SELECT max(seq) FROM cache_log GROUP BY address) AND NOT deleted
